"""Detect and redact passwords, keys and tokens, including those in nested encodings of any depth.

A single regex pass prefilters each batch for texts that contain a match or decodable content.
Only those are decoded layer by layer. There is no shuffle, and tasks keep no state between texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    greatest,
    lit,
    size,
    struct,
    substr,
    substring,
    when,
)

from modelwatch.llm.corpus import select_texts, sanitized_text
from modelwatch.llm.encoded_layers import ANY_ENCODING, decode_layers

# Finding kind for a span that exceeds the decoding budget and so cannot be verified as free of secrets.
OPAQUE = "opaque"

_FINDINGS = (
    "array<struct<kind: string, start: int, end: int, encodings: array<string>>>"
)
_FINDING = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "encodings": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class Rule:
    """A detection rule. The secret is the last group of ``pattern``, or the whole match if it has no groups.

    The pattern is matched against UTF-8, and must be valid in both RE2 and Python. Leftmost
    non-overlapping matches are found first, then secrets shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    min_length: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)


@dataclass(frozen=True)
class Scanner:
    """A rule-based secret scanner.

    Each text has a decoding budget of ``spare_bytes`` plus ``max_growth`` times its size. A span covers
    only the secret, or with ``whole_matches`` the entire match, including a prefix such as ``token=``.
    """

    rules: Sequence[Rule] = RULES
    max_growth: int = 32
    spare_bytes: int = 8 * 1024**2
    whole_matches: bool = False

    def findings(self, text: Column) -> Column:
        """Return the secrets in a non-null text, sorted by ``start`` and then by rule order."""
        prefilter_pattern = "|".join(
            [*(f"(?:{rule.pattern})" for rule in self.rules), ANY_ENCODING]
        )

        @arrow_udf(_FINDINGS)
        def scan(texts: pa.Array) -> pa.Array:
            contents = texts.cast(pa.large_binary())
            findings_by_row = [[]] * len(contents)
            for row in pc.indices_nonzero(
                pc.match_substring_regex(contents, prefilter_pattern)
            ).to_pylist():
                findings_by_row[row] = self._scan_layers(contents[row].as_py())
            return pa.array(findings_by_row, pa.list_(_FINDING))

        return scan(text)

    def _scan_layers(self, text: bytes) -> list[tuple]:
        kinds = [*(rule.kind for rule in self.rules), OPAQUE]
        encodings_by_span = {}
        for layer, fully_decoded in decode_layers(
            text, self.spare_bytes + self.max_growth * len(text)
        ):
            spans = [
                (
                    rule_index,
                    layer.span(
                        *match.span(0 if self.whole_matches else match.re.groups)
                    ),
                )
                for rule_index, rule in enumerate(self.rules)
                for match in layer.matches(rule.pattern)
                if len(match[match.re.groups]) >= rule.min_length
            ]
            if not fully_decoded:
                spans.append((len(self.rules), layer.span()))
            for rule_index, (start, end) in spans:
                known_encodings = encodings_by_span.get(
                    (start, rule_index, end), layer.encodings
                )
                encodings_by_span[start, rule_index, end] = min(
                    known_encodings, layer.encodings, key=len
                )
        return [
            (kinds[rule_index], start, end, encodings)
            for (start, rule_index, end), encodings in sorted(encodings_by_span.items())
        ]


def find_secrets(documents: DataFrame, scanner: Scanner = Scanner()) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of ``(kind, start, end, encodings)`` structs.

    Offsets are 0-based code points, and ``end`` is exclusive. ``encodings`` is the shortest decoding
    chain that exposed the secret, and is empty for a plaintext secret. A secret in a compressed
    stream spans the whole stream. A null or empty text has no secrets. All rows are returned,
    including duplicates and rows with a null id.
    """
    return documents.select(
        col("doc_id").cast("long"), scanner.findings(sanitized_text()).alias("secrets")
    )


def redact_secrets(
    documents: DataFrame, scanner: Scanner = Scanner(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each run of overlapping secrets in ``text`` with one ``mask``, keeping all rows and columns.

    Texts without secrets, including nulls, are left unchanged.
    """
    text = col("text")
    secrets = col("secrets")
    original = col("original")

    def mask_secret(acc: Column, secret: Column) -> Column:
        gap_and_mask = concat(
            substring(text, acc.end + 1, secret.start - acc.end), lit(mask)
        )
        masked_text = concat(
            acc.text, when(secret.start >= acc.end, gap_and_mask).otherwise("")
        )
        return struct(
            masked_text.alias("text"), greatest(acc.end, secret.end).alias("end")
        )

    initial_acc = struct(lit("").alias("text"), lit(0).alias("end"))
    redacted = aggregate(
        secrets,
        initial_acc,
        mask_secret,
        lambda acc: concat(acc.text, substr(text, acc.end + 1)),
    )
    scanned = select_texts(documents, struct("*").alias("original")).withColumn(
        "secrets", scanner.findings(text)
    )
    row = when(size(secrets) > 0, original.withField("text", redacted)).otherwise(
        original
    )
    return scanned.select(row.alias("row")).select("row.*")
