"""A small neural network that predicts the class of a masked token from its left and right context.

Context classes are embedded and fed into one hidden layer. The output is a two-level hierarchical softmax,
first over groups of classes and then within the target group, which computes ``2 * sqrt(n)`` logits for
``n`` classes instead of ``n``. Activations have one row per token.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np

_FLOAT = np.float32

# Logits up to this magnitude can be exponentiated and summed in float32 without overflow or underflow.
_SAFE_SCORE = 75

Layers = dict[str, np.ndarray]
Batch = tuple[np.ndarray, np.ndarray]
Exponential = Callable[..., np.ndarray]


def rough_exp(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Approximate ``np.exp`` to within 3% by writing the float32 exponent bits directly (Schraudolph, 1999)."""
    np.multiply(values, 2**23 / math.log(2), out=out)
    out += 2**23 * (127 - 0.0437)
    np.copyto(out.view(np.int32).ravel(), out.ravel(), casting="unsafe")
    return out


class Workspace:
    """Scratch buffers reused across batches and softmax levels so that they stay in the CPU cache."""

    def __init__(self) -> None:
        self._held: dict[tuple[str, np.dtype], np.ndarray] = {}

    def array(self, name: str, dtype: np.dtype, *shape: int) -> np.ndarray:
        """Return the named buffer in the given shape. Its contents are not cleared between uses."""
        size = math.prod(shape)
        if (name, dtype) not in self._held or len(self._held[name, dtype]) < size:
            self._held[name, dtype] = np.empty(size, dtype)
        return self._held[name, dtype][:size].reshape(shape)

    def rows(self, name: str, table: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Gather ``table[indices]``. Indices must be in range; "wrap" mode only avoids a bounds check and a copy."""
        return table.take(
            indices,
            0,
            self.array(name, table.dtype, *indices.shape, table.shape[1]),
            "wrap",
        )

    def product(self, name: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute ``left @ right`` into the named buffer."""
        return np.matmul(
            left, right, out=self.array(name, left.dtype, len(left), right.shape[1])
        )


@dataclass(frozen=True)
class Network:
    """Network architecture with ``window`` context tokens on each side. Weights are passed as one flat array."""

    window: int = 2
    groups: int = 32
    embedding: int = 12
    hidden: int = 32

    @property
    def classes(self) -> int:
        """The number of token classes."""
        return self.groups**2

    def initial_weights(self, class_counts: np.ndarray) -> np.ndarray:
        """Return initial weights that ignore the context and predict each class by its frequency."""
        weights = np.zeros(sum(map(math.prod, self._shapes().values())), _FLOAT)
        layers = self._layers(weights)
        rng = np.random.default_rng(0)
        for name in ("embed", "mix", "steer"):
            layers[name][:] = rng.normal(
                0, layers[name].shape[1] ** -0.5, layers[name].shape
            )
        counts = class_counts.reshape(self.groups, self.groups) + 0.01
        layers["group_bias"][:, 0], layers["member_bias"][:] = np.log(
            counts.sum(axis=1)
        ), np.log(counts.T)
        return weights

    def log_probs(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        workspace: Workspace | None = None,
    ) -> np.ndarray:
        """Return the log-probability of each target class given the corresponding row of context classes."""
        layers = self._layers(weights)
        workspace = workspace or Workspace()
        probs = np.ones(len(targets))
        _, pre_activations = self._mixed(layers, contexts, workspace)
        for _, _, exp_logits, target_idx in self._softmaxes(
            layers, pre_activations, targets, workspace, np.exp
        ):
            probs *= exp_logits.take(target_idx) / _row_sums(exp_logits) + 1e-30
        return np.log(probs)

    def gradient(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        exp: Exponential = np.exp,
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over the targets."""
        gradient = np.empty_like(weights)
        self._backward(
            self._layers(weights),
            self._layers(gradient),
            (contexts, targets),
            Workspace(),
            exp,
        )
        return gradient

    def train(
        self, weights: np.ndarray, batches: Iterable[Batch], rate: float
    ) -> tuple[np.ndarray, int]:
        """Run one RMSProp step per (contexts, targets) batch and return the updated weights and the token count.

        Gradients use ``rough_exp``, whose error is far below the mini-batch noise. Scoring always uses ``np.exp``.
        """
        weights = weights.astype(_FLOAT)
        gradient = np.empty_like(weights)
        mean_square = np.zeros_like(weights)
        n_tokens = 0
        layers = self._layers(weights)
        grads = self._layers(gradient)
        workspace = Workspace()
        for step, (contexts, targets) in enumerate(batches, 1):
            self._backward(layers, grads, (contexts, targets), workspace, rough_exp)
            mean_square += (gradient * gradient + 1e-4 - mean_square) * (
                1 / min(step, 100)
            )
            weights -= rate * gradient / np.sqrt(mean_square)
            n_tokens += len(targets)
        return weights, n_tokens

    def _shapes(self) -> dict[str, tuple[int, int]]:
        return {
            "embed": (self.classes, self.embedding),
            "mix": (self.hidden, 2 * self.window * self.embedding),
            "mix_bias": (self.hidden, 1),
            "steer": (self.hidden, self.groups),
            "group": (self.groups, self.hidden),
            "group_bias": (self.groups, 1),
            "member": (self.groups, self.hidden),
            "member_bias": (self.groups, self.groups),
        }

    def _layers(self, weights: np.ndarray) -> Layers:
        layers, start = {}, 0
        for name, shape in self._shapes().items():
            layers[name] = weights[start : (start := start + math.prod(shape))].reshape(
                shape
            )
        return layers

    def _mixed(
        self, layers: Layers, contexts: np.ndarray, workspace: Workspace
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context embeddings and the hidden layer's pre-activations."""
        inputs = workspace.rows("inputs", layers["embed"], contexts).reshape(
            len(contexts), -1
        )
        pre_activations = workspace.product("mixed", inputs, layers["mix"].T)
        pre_activations += workspace.rows(
            "spare", layers["mix_bias"].T, np.zeros(len(contexts), np.intp)
        )
        return inputs, pre_activations

    def _softmaxes(
        self,
        layers: Layers,
        pre_activations: np.ndarray,
        targets: np.ndarray,
        workspace: Workspace,
        exp: Exponential,
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (name, activations, exponentiated logits, flat target indices) for each softmax level.

        Buffers are reused, so the arrays are only valid until the next iteration.
        """
        group = (targets // self.groups).astype(np.intp)
        offsets = np.arange(0, len(targets) * self.groups, self.groups)
        levels = ("group", np.zeros(len(group), np.intp), group), (
            "member",
            group,
            targets - group * self.groups,
        )
        for name, bias_rows, labels in levels:
            if name == "member":
                pre_activations += workspace.rows("spare", layers["steer"].T, group)
            activations = workspace.array(
                "active", pre_activations.dtype, *pre_activations.shape
            )
            activations.view(np.uint8).fill(0)
            logits = workspace.product(
                "scores",
                np.maximum(pre_activations, activations, out=activations),
                layers[name].T,
            )
            logits += workspace.rows("spare", layers[f"{name}_bias"].T, bias_rows)
            if max(logits.max(), -logits.min()) > _SAFE_SCORE:
                np.maximum(
                    logits - logits.max(axis=1, keepdims=True), -_SAFE_SCORE, out=logits
                )
            yield name, activations, exp(logits, out=logits), offsets + labels

    def _backward(
        self,
        layers: Layers,
        grads: Layers,
        batch: Batch,
        workspace: Workspace,
        exp: Exponential,
    ) -> None:
        """Backpropagate one batch, writing the gradients into ``grads``."""
        contexts, targets = batch
        inputs, pre_activations = self._mixed(layers, contexts, workspace)
        deltas = []
        for name, activations, errors, target_idx in self._softmaxes(
            layers, pre_activations, targets, workspace, exp
        ):
            errors *= 1 / _row_sums(errors)[:, None]
            errors.ravel()[target_idx] -= 1
            np.matmul(errors.T, activations, out=grads[name])
            deltas.append(
                workspace.product("spare" if deltas else "back", errors, layers[name])
            )
            deltas[-1] *= activations > 0
            if name == "group":
                grads["group_bias"][:, 0] = _row_sums(errors.T)
            else:
                one_hot = workspace.rows(
                    "active",
                    np.eye(self.groups, dtype=errors.dtype),
                    targets // self.groups,
                )
                grads["member_bias"][:], grads["steer"][:] = (
                    errors.T @ one_hot,
                    deltas[-1].T @ one_hot,
                )
        hidden_grad = np.add(*deltas, out=deltas[0])
        grads["mix"][:], grads["mix_bias"][:, 0] = hidden_grad.T @ inputs, _row_sums(
            hidden_grad.T
        )
        _sum_rows_by_index(
            workspace.product("inputs", hidden_grad, layers["mix"]),
            contexts,
            grads["embed"],
            workspace,
        )


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix-vector product, since NumPy is slow to reduce many short rows."""
    return values @ np.ones(values.shape[1], values.dtype)


def _sum_rows_by_index(
    values: np.ndarray, indices: np.ndarray, totals: np.ndarray, workspace: Workspace
) -> None:
    """Zero ``totals``, then scatter-add the rows of ``values`` into it at ``indices``."""
    totals[:] = 0
    if totals.shape[1] % 2 == 0:
        # View as complex numbers to add two elements per operation.
        totals, values = (
            arr.view(np.result_type(arr, np.complex64)) for arr in (totals, values)
        )
    flat_indices = workspace.rows(
        "cells", np.arange(totals.size).reshape(totals.shape), indices
    )
    np.add.at(totals.ravel(), flat_indices.ravel(), values.ravel())
