"""Detect and mask PII using regex patterns, plus a conditional random field (CRF) for what they miss.

The CRF assigns each token a BIO label: beginning of, inside or outside a PII span. Its only features are word
shapes and a few cue words, so a small labelled dataset is enough to train it for text in any language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.arrays import run_offsets
from freshet.llm.crf import OUTSIDE, LinearChainCRF, fit_crf
from freshet.llm.fitting import fit_per_group
from freshet.llm.pii_patterns import PATTERNS, find_pattern_spans
from freshet.llm.text import batched_text_udf, to_valid_utf8
from freshet.llm.word_shapes import Tokens

SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)

Span = tuple[str, int, int, bool]


@dataclass(frozen=True)
class Tagger:
    """A BIO tagger. For ``kinds[k]``, ``2k + 1`` is the begin label and ``2k + 2`` is the inside label."""

    kinds: tuple[str, ...]
    model: LinearChainCRF

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Return (row index, kind, start, end) for each predicted span, with offsets in code points."""
        tokens = Tokens(texts)
        labels = self.model.best_labels(*tokens.features(), tokens.lengths)
        tagged_idx = np.flatnonzero(labels != OUTSIDE)
        kind_ids, inside = np.divmod(labels[tagged_idx] - 1, 2)
        is_start = (
            (inside == 0)
            | (np.diff(tagged_idx, prepend=-2) > 1)
            | (kind_ids != np.roll(kind_ids, 1))
        )
        is_start |= np.isin(tagged_idx, run_offsets(tokens.lengths))
        rows, starts, ends = tokens.locate(
            tagged_idx[is_start], tagged_idx[np.roll(is_start, -1)]
        )
        return zip(
            rows.tolist(),
            [self.kinds[k] for k in kind_ids[is_start]],
            starts.tolist(),
            ends.tolist(),
            strict=True,
        )


def train_tagger(
    examples: DataFrame, max_examples: int = 5000, max_example_chars: int = 2000
) -> Tagger:
    """Train a tagger on ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``, in code points).

    Training runs in a single task on the first ``max_examples`` rows, in hash order, that are no longer than
    ``max_example_chars``. Rows with null text or null spans are ignored, as are spans with a null field. A tagger
    trained without any spans detects nothing.
    """
    valid_df = examples.filter(
        (F.length("text") <= max_example_chars) & F.col("spans").isNotNull()
    )
    valid_df = valid_df.select(to_valid_utf8("text").alias("text"), "spans")
    sample_df = (
        valid_df.orderBy(F.xxhash64("text", "spans"))
        .limit(max_examples)
        .withColumn("sample", F.lit(0))
    )
    return fit_per_group(sample_df, "sample", _fit_tagger).get(0) or _fit_tagger(
        sample_df.toArrow()
    )


def detect_pii(docs: DataFrame, tagger: Tagger, text_column: str = "text") -> DataFrame:
    """Add or replace ``spans``: structs of ``kind``, ``start``, ``end`` (exclusive) and ``by_pattern``.

    Offsets are in code points. All valid pattern matches are included, even when different kinds overlap. Tagger
    spans are included unless they overlap a pattern match. Spans are sorted by kind (email, ip, card, phone, then
    the tagger's other kinds alphabetically) and start offset. Each row is processed independently on its full text;
    null or empty text has no spans.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    spans_udf = batched_text_udf(
        lambda texts: pa.array(
            _detect_spans(broadcast_tagger.value, texts), _SPANS_ARROW_TYPE
        ),
        SPANS_SCHEMA,
    )
    return docs.withColumn("spans", spans_udf(text_column))


def mask_pii(docs: DataFrame, tagger: Tagger, text_column: str = "text") -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the first span. All rows, null texts and other
    columns are preserved.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def mask_batch(texts: pa.Array) -> pa.Array:
        detections = enumerate(_detect_spans(broadcast_tagger.value, texts))
        return pa.array(
            [
                _mask_spans(texts[row].as_py(), spans) if spans else None
                for row, spans in detections
            ],
            pa.string(),
        )

    return docs.withColumn(
        text_column,
        F.coalesce(batched_text_udf(mask_batch, "string")(text_column), text_column),
    )


def _fit_tagger(sample: pa.Table) -> Tagger:
    sample = sample.sort_by("text")
    spans = [
        (row, span["kind"], span["start"], span["end"])
        for row, row_spans in enumerate(sample["spans"].to_pylist())
        for span in row_spans
        if span and None not in span.values()
    ]
    kinds = tuple(sorted({kind for _, kind, _, _ in spans}))

    tokens = Tokens(sample["text"].combine_chunks())
    token_idx = np.arange(len(tokens.starts))
    offsets = run_offsets(tokens.lengths)
    _, starts, ends = tokens.locate(token_idx, token_idx)
    labels = np.full(len(token_idx), OUTSIDE)
    for row, kind, start, end in spans:
        row_tokens = token_idx[offsets[row] : offsets[row + 1]]
        span_tokens = row_tokens[
            (starts[row_tokens] < end) & (ends[row_tokens] > start)
        ]
        labels[span_tokens] = 2 * kinds.index(kind) + 2
        labels[span_tokens[:1]] -= 1
    return Tagger(
        kinds, fit_crf(*tokens.features(), labels, tokens.lengths, 2 * len(kinds) + 1)
    )


def _detect_spans(tagger: Tagger, texts: pa.Array) -> list[list[Span]]:
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    matched_offsets: dict[int, set[int]] = {}
    for row, kind, start, end in find_pattern_spans(texts):
        spans[row].append((kind, start, end, True))
        matched_offsets.setdefault(row, set()).update(range(start, end))
    for row, kind, start, end in tagger.spans(texts):
        if row not in matched_offsets or matched_offsets[row].isdisjoint(
            range(start, end)
        ):
            spans[row].append((kind, start, end, False))
    kinds = [*PATTERNS, *tagger.kinds]
    return [
        sorted(row_spans, key=lambda span: (kinds.index(span[0]), span[1]))
        for row_spans in spans
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
