"""Replace personally identifiable information (PII) in texts with format-preserving pseudonyms.

Each value that passes its format's validation is mapped by a keyed permutation within that format: a card number
becomes another valid card number, and a date another date. Equal values get the same pseudonym across documents and
runs, without a lookup table or a shuffle, and distinct values never collide.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from vialtrace.llm.feistel import KeyedPermutation
from vialtrace.llm.pii_formats import PII_FORMATS, KEY_BODY, KEY_MARK, PiiFormat
from vialtrace.llm.tasks import make_arrow_udf, sliced, sanitize_text

PII_KINDS = frozenset(pii_format.kind for pii_format in PII_FORMATS)
# Prefilter: every format requires one of these hints on its line, so other lines are skipped.
PII_HINT_PATTERN = f"[0-9@=_]|A[KS]IA|sk-|xox|{KEY_MARK}"
PII_HINT_REGEX = re.compile(PII_HINT_PATTERN)
PRIVATE_KEY_BODY_REGEX = re.compile(rf"(?:(?<={KEY_MARK})|(?<={KEY_MARK}\r)){KEY_BODY}")

SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
PSEUDONYMIZED_TYPE = pa.struct([("text", pa.string()), ("spans", pa.list_(SPAN_TYPE))])
Span = tuple[str, int, int]


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    kinds: Collection[str] = PII_KINDS,
    reverse: bool = False,
    text_column: str = "text",
    spans_column: str | None = "spans",
) -> DataFrame:
    """Pseudonymize each text and add each pseudonym's ``kind``, ``start`` and ``end`` (character offsets in the new text).

    Texts without PII, including null and empty ones, are unchanged and have no spans. Long texts are scanned in
    full. All rows, including duplicates, are returned with their other columns; an existing ``spans_column`` is
    overwritten. When formats overlap, the one listed first in ``pii_formats.PII_FORMATS`` takes precedence.

    Args:
        key: Secret key. Anyone who has it can reverse the pseudonymization.
        kinds: The subset of ``PII_KINDS`` to replace.
        reverse: Restore values pseudonymized with this key. A date is restored to the same day, but its leading zeros
            and abbreviations may differ. Ambiguous dates like ``03/04/2021`` are parsed month first where possible.
        spans_column: Name of the output column for the spans, or None to omit it.
    """
    if unknown_kinds := set(kinds) - PII_KINDS:
        raise ValueError(f"Unknown kinds of personal data: {sorted(unknown_kinds)}")
    permutation = KeyedPermutation(key, reverse)
    formats = [pii_format for pii_format in PII_FORMATS if pii_format.kind in kinds]

    def pseudonymize_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in sliced(arrays):
            results: list[tuple[str | None, list[Span]]] = [(None, [])] * len(texts)
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, PII_HINT_PATTERN)
            ):
                text, spans = pseudonymize_text(
                    texts[row].as_py(), permutation, formats
                )
                results[row] = (text if spans else None, spans)
            yield pa.array(results, PSEUDONYMIZED_TYPE)

    return_type = (
        "text string, spans array<struct<kind: string, start: long, end: long>>"
    )
    pseudonymized = make_arrow_udf(
        docs.sparkSession, pseudonymize_batches, return_type
    )(sanitize_text(text_column))
    extra_columns = {spans_column: pseudonymized["spans"]} if spans_column else {}
    return docs.withColumns(
        {text_column: coalesce(pseudonymized["text"], text_column)} | extra_columns
    )


def pseudonymize_text(
    text: str, permutation: KeyedPermutation, formats: Sequence[PiiFormat] = PII_FORMATS
) -> tuple[str, list[Span]]:
    """Return the pseudonymized text and the spans of its pseudonyms."""
    parts = []
    spans = []
    prev_end = 0
    output_length = 0
    for line_start, line in _iter_candidate_lines(text):
        for start, end, kind, pseudonym in sorted(
            _find_replacements(line, permutation, formats)
        ):
            parts += [text[prev_end : line_start + start], pseudonym]
            output_length += line_start + start - prev_end + len(pseudonym)
            spans.append((kind, output_length - len(pseudonym), output_length))
            prev_end = line_start + end
    return "".join([*parts, text[prev_end:]]), spans


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line containing a PII hint. A multi-line private key counts as one line."""
    end = 0
    while hint := PII_HINT_REGEX.search(text, end):
        start = text.rfind("\n", 0, hint.start()) + 1
        end = text.find("\n", hint.end())
        while end >= 0 and (key_body := PRIVATE_KEY_BODY_REGEX.match(text, end)):
            end = text.find("\n", key_body.end())
        end = len(text) if end < 0 else end
        yield start, text[start:end]


def _find_replacements(
    line: str, permutation: KeyedPermutation, formats: Sequence[PiiFormat]
) -> Iterator[tuple[int, int, str, str]]:
    """Yield ``(start, end, kind, pseudonym)`` for each valid match, masking it so later formats cannot match it."""
    for kind, pattern, make_pseudonym in formats:
        parts, prev_end, position = [], 0, 0
        while match := pattern.search(line, position):
            position = match.start() + 1
            if pseudonym := make_pseudonym(match, permutation):
                start, end = match.span("value")
                yield start, end, kind, pseudonym
                parts += [line[prev_end:start], "\0" * (end - start)]
                prev_end = position = end
        line = "".join([*parts, line[prev_end:]])
