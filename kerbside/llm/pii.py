"""Finding and masking personal data by weak supervision, with built-in functions only.

Patterns propose spans. Labelers vote on each by its format, by gazetteers and by its context. One
scan counts the combinations of votes, from which the labelers' reliabilities and a span classifier
are fitted. A second scan applies that classifier. Neither shuffles any text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    exp,
    explode_outer,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from kerbside.llm.corpus import temp_column_name, sanitised_text, with_text
from kerbside.llm.pii_labelers import (
    FINDERS,
    LABELERS,
    FEATURES,
    PiiFinder,
    extract_features,
)
from kerbside.llm.spans import let, replace_spans, prefix_scan
from kerbside.llm.weak_labels import estimate_reliabilities, fit_classifier

BASE_KINDS = tuple(finder.kind for finder in FINDERS if finder.base)

_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class SpanClassifier:
    """For each kind, every labeler's estimated reliability, and logistic weights for votes and traits."""

    reliabilities: Mapping[str, Mapping[str, float]]
    weights: Mapping[str, Sequence[float]]


def train_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit the classifier on the votes for every candidate span of ``docs``. Without any, it is a plain vote."""
    table = (
        docs.select(inline(_candidate_spans()))
        .groupBy("kind", "features")
        .count()
        .collect()
    )
    reliabilities, weights = {}, {}
    for kind in (finder.kind for finder in FINDERS):
        rows = sorted(
            [*row.features, row["count"]] for row in table if row.kind == kind
        )
        cells = np.array(rows, float).reshape(-1, len(LABELERS) + len(FEATURES) + 1)
        votes = cells[:, : len(LABELERS)]
        shapes = cells[:, len(LABELERS) : -1]
        counts = cells[:, -1]
        estimate = estimate_reliabilities(votes, counts)
        reliabilities[kind] = dict(zip(LABELERS, estimate.tolist()))
        weights[kind] = fit_classifier(votes, shapes, counts, estimate).tolist()
    return SpanClassifier(reliabilities, weights)


def find_pii(
    docs: DataFrame, classifier: SpanClassifier, name: str = "pii"
) -> DataFrame:
    """Add the column ``name``: spans with ``start``, ``end``, ``kind``, ``base`` and ``chance``, by start and kind.

    Well-formed emails, IP addresses, card numbers and international phone numbers are ``base`` spans,
    and always stay. Another candidate is added if a labeler votes for it, the classifier gives it a
    chance over one half, and it is not inside an earlier span.

    Every row gives one row, also a repeated one or one without ``doc_id``. A null or empty text has no spans.
    """
    weights = lit([classifier.weights[finder.kind] for finder in FINDERS])

    def log_odds(span: Column) -> Column:
        terms = zip_with(
            span.features,
            weights[span.finder],
            lambda feature, weight: feature * weight,
        )
        return aggregate(terms, lit(0.0), lambda total, term: total + term)

    def accepted(span: Column) -> Column:
        return span.base | (
            array_contains(F.slice(span.features, 1, len(LABELERS)), 1)
            & (log_odds(span) > 0)
        )

    def described(span: Column) -> Column:
        fields = [
            span[field].alias(field) for field in ("start", "end", "kind", "base")
        ]
        return struct(*fields, (1 / (1 + exp(-log_odds(span)))).alias("chance"))

    spans = transform(
        let(F.filter(_candidate_spans(), accepted), _drop_nested_spans), described
    )
    # As the output of a generator, the spans are found once however often the column is used.
    return docs.withColumn(name, explode_outer(array(spans)))


def mask_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each span of ``find_pii`` by its kind, as in ``[EMAIL]``. All rows and columns stay."""
    found = temp_column_name()
    masked = replace_spans(
        sanitised_text(),
        col(found),
        lambda span: format_string("[%s]", upper(span.kind)),
    )
    return with_text(find_pii(docs, classifier, found), masked).drop(found)


def _candidate_spans() -> Column:
    """The candidate spans of all finders in the text, by start and finder."""
    needs = sorted({finder.needs for finder in FINDERS})

    def search(text: Column) -> Callable[[Column], Column]:
        return lambda has: array(
            *(
                when(has[needs.index(each.needs)], _find_matches(each, text))
                for each in FINDERS
            )
        )

    per_finder = let(
        sanitised_text(), lambda text: let(array(*map(text.rlike, needs)), search(text))
    )
    return sort_array(flatten(F.filter(per_finder, lambda spans: spans.isNotNull())))


def _find_matches(finder: PiiFinder, text: Column) -> Column:
    """The matches of a finder with their offsets, votes and traits, or null if there are none.

    No function gives the offsets of all matches, so they are summed from the lengths of the matches
    and of the gaps between them.
    """

    def span(value: Column, gap: Column, next_gap: Column, end: Column) -> Column:
        def features(before: Column) -> Column:
            return array(
                *finder.votes(value, before, left(next_gap, lit(1))),
                *extract_features(value, before)
            )

        return struct(
            (end - length(value)).alias("start"),
            lit(FINDERS.index(finder)).alias("finder"),
            end.alias("end"),
            lit(finder.kind).alias("kind"),
            (finder.well_formed(value) if finder.base else lit(False)).alias("base"),
            let(right(gap, lit(_CONTEXT_CHARS)), features).alias("features"),
        )

    def located(values: Column, gaps: Column) -> Column:
        steps = transform(values, lambda value, at: length(gaps[at]) + length(value))
        return transform(
            prefix_scan(steps, add),
            lambda end, at: span(values[at], gaps[at], gaps[at + 1], end),
        )

    def if_any(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(split(text, finder.pattern), lambda gaps: located(values, gaps)),
        )

    return let(regexp_extract_all(text, lit(finder.pattern), 0), if_any)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop the added spans that end no later than one before them."""

    def beyond(covered: Column) -> Column:
        return F.filter(
            spans,
            lambda span, at: span.base
            | (span.end > coalesce(get(covered, at - 1), lit(0))),
        )

    return let(prefix_scan(spans["end"], greatest), beyond)
