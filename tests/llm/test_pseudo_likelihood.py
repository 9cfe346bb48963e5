"""Tests that the masked language model is normalized, uses bidirectional context, and scores every token."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from kerbside.llm.flat import Chars, sequence_hashes
from kerbside.llm.pseudo_likelihood import score_documents, tokenize, train_model
from kerbside.llm.window_network import Network, Workspace, rough_exp
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    make_docs_with_ids,
    random_text,
    with_conflicting_columns,
)

PHRASES = [random_text(n, 3) for n in range(400)]


def fluent(seed: int, phrases: int = 150) -> str:
    return " ".join(random.Random(seed).choices(PHRASES, k=phrases))


@pytest.fixture(scope="module")
def model(spark):
    return train_model(tokenize(documents(spark, map(fluent, range(900)))))


def test_gradient_matches_finite_differences():
    network = Network(groups=3, embedding=2, hidden=4)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(network.initial_weights(np.ones(9))))
    contexts = rng.integers(0, 9, (20, 4))
    targets = rng.integers(0, 9, 20)

    def loss(perturbed_weights: np.ndarray) -> float:
        return -network.log_probs(perturbed_weights, contexts, targets).sum()

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, contexts, targets) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_approximate_exp_is_within_three_percent():
    values = np.linspace(-75, 75, 100_001, dtype=np.float32)
    assert (
        np.abs(rough_exp(values, np.empty_like(values)) / np.exp(values) - 1).max()
        <= 0.03
    )


@pytest.mark.parametrize("spread", [0.3, 5])
def test_gradient_approximation_error_is_far_below_batch_noise(spread):
    network, rng = Network(), np.random.default_rng(0)
    weights = rng.normal(0, spread, len(network.initial_weights(np.ones(1024)))).astype(
        np.float32
    )
    batch, other_batch = (
        (rng.integers(0, 1024, (1024, 4)), rng.integers(0, 1024, 1024))
        for _ in range(2)
    )
    exact = network.gradient(weights, *batch)
    error = network.gradient(weights, *batch, rough_exp) - exact
    noise = network.gradient(weights, *other_batch) - exact
    assert np.linalg.norm(error) < 0.02 * np.linalg.norm(noise)


def test_workspace_does_not_leak_state_between_batches():
    network = Network()
    rng = np.random.default_rng(0)
    workspace = Workspace()
    weights = network.initial_weights(
        rng.integers(1, 99, network.classes)
    ) + np.float32(0.01)
    for batch_size in (50, 7, 300, 1):
        batch = rng.integers(0, network.classes, (batch_size, 4)), rng.integers(
            0, network.classes, batch_size
        )
        assert network.log_probs(weights, *batch, workspace) == pytest.approx(
            network.log_probs(weights, *batch)
        )


@pytest.mark.parametrize("spread", [0.1, 30])
def test_class_probabilities_sum_to_one_regardless_of_weight_scale(spread):
    network = Network(groups=4)
    rng = np.random.default_rng(0)
    weights = rng.normal(0, spread, len(network.initial_weights(np.ones(16)))).astype(
        np.float32
    )
    probs = np.exp(
        network.log_probs(weights, np.tile([3, 1, 4, 1], (16, 1)), np.arange(16))
    )
    assert probs.sum() == pytest.approx(1, abs=1e-5)


def test_token_probabilities_sum_to_one_for_fixed_context(spark, model):
    scores = score_documents(
        tokenize(documents(spark, sorted(set(" ".join(PHRASES).split())))), model
    )
    assert np.exp(collect_by_doc_id(scores, "log_likelihood")).sum() == pytest.approx(
        1, abs=0.01
    )


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark, model):
    text = fluent(10_000)
    shuffled = " ".join(random.Random(0).sample(text.split(), 450))
    original_ppl, shuffled_ppl = collect_by_doc_id(
        score_documents(tokenize(documents(spark, [text, shuffled])), model),
        "pseudo_perplexity",
    )
    assert original_ppl < 100 and shuffled_ppl > 1200


def test_network_learns_from_left_and_right_context():
    network = Network(window=1, groups=3)
    rng = np.random.default_rng(0)
    for predictive_side in (0, 1):
        contexts = rng.integers(0, 9, (200, 64, 2))
        batches = [(batch, batch[:, predictive_side]) for batch in contexts]
        weights, _ = network.train(
            network.initial_weights(np.ones(9)), batches[1:], rate=0.01
        )
        assert network.log_probs(weights, *batches[0]).mean() > -0.1


def test_joined_and_broadcast_counts_give_same_scores(spark, model):
    docs = tokenize(documents(spark, [fluent(1), "never seen before"]))
    broadcast_scores, join_scores = (
        collect_by_doc_id(score_documents(docs, model, limit), "log_likelihood")
        for limit in (1 << 22, 1200)
    )
    assert (
        join_scores == pytest.approx(broadcast_scores)
        and np.isfinite(broadcast_scores).all()
    )


def test_scores_match_per_token_reference_implementation(spark, model):
    network = model.network
    counts = Counter(" ".join(map(fluent, range(900))).split())
    chars = Chars.of(list(counts), ending="")
    layers = network._layers(model.weights.astype(float))
    frequent_tokens = model.own_class_tokens.tolist()
    suffix_classes = dict(model.token_counts.select("token", "ending").collect())
    hashes = sequence_hashes(chars.points, chars.bounds).view(np.int64).tolist()
    classes = {
        word: (
            256 + frequent_tokens.index(token)
            if token in frequent_tokens
            else suffix_classes[token]
        )
        for word, token in zip(counts, hashes)
    }

    def log_prob(
        hidden: np.ndarray, layer: str, bias: np.ndarray, target: int
    ) -> float:
        logits = layers[layer] @ np.maximum(hidden, 0) + bias
        return logits[target] - math.log(np.exp(logits).sum())

    def log_likelihood(text: str) -> float:
        words, total = re.findall(r"\w+", text), 0.0
        padded = [0, 0, *map(classes.get, words), 0, 0]
        for i, word in enumerate(words):
            context, (group, member) = padded[i : i + 2] + padded[
                i + 3 : i + 5
            ], divmod(classes[word], 32)
            hidden = (
                layers["mix"] @ layers["embed"][context].ravel()
                + layers["mix_bias"][:, 0]
            )
            total += log_prob(hidden, "group", layers["group_bias"][:, 0], group)
            total += log_prob(
                hidden + layers["steer"][:, group],
                "member",
                layers["member_bias"][:, group],
                member,
            )
            total += math.log(
                counts[word]
                / sum(
                    n for other, n in counts.items() if classes[other] == classes[word]
                )
            )
        return total

    texts = [fluent(5000 + n, n) for n in range(12)] + [" ".join(sorted(counts)[:60])]
    scores = collect_by_doc_id(
        score_documents(tokenize(documents(spark, texts)), model), "log_likelihood"
    )
    assert scores == pytest.approx(list(map(log_likelihood, texts)), rel=1e-4)


def test_scores_do_not_depend_on_partitioning(spark):
    def compute_scores(n_partitions: int) -> list[float]:
        corpus = tokenize(
            documents(spark, map(fluent, range(200))).repartition(n_partitions),
            shard_bytes=50_000,
        )
        assert corpus.select("shard").distinct().count() == 12
        return collect_by_doc_id(
            score_documents(corpus, train_model(corpus)), "pseudo_perplexity"
        )

    assert compute_scores(48) == pytest.approx(compute_scores(1), rel=1e-3)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (None, "no id"),
        (3, "Hi, you!!"),
        (3, "Hi, you!!"),
        (4, fluent(0, 60_000)),
    ]
    docs = tokenize(with_conflicting_columns(make_docs_with_ids(spark, rows)))
    scores = {
        row.doc_id: row for row in score_documents(docs, train_model(docs)).collect()
    }
    assert {doc_id: row.n_tokens for doc_id, row in scores.items()} == {
        1: 0,
        2: 0,
        None: 2,
        3: 8,
        4: 180_000,
    }
    assert scores[1][2:] == (0, None) and all(
        scores[doc_id].log_likelihood < 0 for doc_id in (None, 3, 4)
    )


@pytest.mark.parametrize("texts", [[], ["", None]])
def test_handles_corpus_without_tokens(spark, texts):
    corpus = tokenize(documents(spark, texts))
    assert collect_by_doc_id(
        score_documents(corpus, train_model(corpus)), "n_tokens"
    ) == [0] * len(texts)
