"""Secret scanning that links related credential parts by proximity.

A usable credential has several parts: an identifier, a secret and an endpoint. Strong patterns are distinctive enough
to be reported on their own. Weak patterns, such as a username, a URL or a high-entropy token, are reported only when an
interval join finds a complementary match nearby in the same scope.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gridmarket.functions.numeric import int_div
from gridmarket.llm.batches import configure_arrow_batch_size, iter_text_slices
from gridmarket.llm.corpus import document_key
from gridmarket.sources.folders import materialize

MAX_LINK_DISTANCE = 256

_IDENTIFIER = "identifier"
_SECRET = "secret"
_ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialRule:
    """A detection rule for one credential part. Matches are leftmost, non-overlapping and filtered by ``accepts``."""

    name: str
    role: str
    is_weak: bool
    pattern: str  # Must be compatible with both Python's re module and RE2.
    accepts: Callable[[re.Match], bool] = bool


def _is_high_entropy(match: re.Match) -> bool:
    """Check whether a token mixes uppercase, lowercase and digits, with an entropy that names and paths rarely reach."""
    token = match[0]
    entropy = -sum(
        n / len(token) * math.log2(n / len(token)) for n in Counter(token).values()
    )
    return entropy >= 3.8 and all(
        any(map(predicate, token))
        for predicate in (str.isupper, str.islower, str.isdigit)
    )


_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_PATTERN = rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"
_ENDPOINT_PATTERNS = (
    r"\b[a-z][a-z0-9+]{1,15}://[\w.:@%~/-]*[\w/]",
    r"\b(?:\d{1,3}\.){3}\d{1,3}(?::\d{2,5})?\b",
    rf"(?i:host|hostname|server|endpoint){_ASSIGNMENT_OPERATOR_PATTERN}[\w-]+\.[\w.:-]*\w",
)
CREDENTIAL_RULES = (
    CredentialRule(
        "assign", _SECRET, False, _ASSIGNMENT_PATTERN, lambda match: len(match[1]) >= 8
    ),
    CredentialRule("access", _IDENTIFIER, False, r"AKIA[A-Z0-9]{12,}"),
    CredentialRule("hex", _SECRET, False, r"[0-9a-f]{32,}"),
    CredentialRule(
        "account",
        _IDENTIFIER,
        True,
        rf"(?i:user|username|login|uid|(?:client|account|app|key)_?id){_ASSIGNMENT_OPERATOR_PATTERN}[\w.@-]*\w",
    ),
    CredentialRule(
        "passcode",
        _SECRET,
        True,
        rf"(?i:password|passwd|passphrase|pwd|secret|token){_ASSIGNMENT_OPERATOR_PATTERN}[\w!#$%&*+/=?@^~-]{{4,}}",
    ),
    CredentialRule(
        "random", _SECRET, True, r"[A-Za-z0-9+/_-]{20,}={0,2}", _is_high_entropy
    ),
    CredentialRule("endpoint", _ENDPOINT, True, "|".join(_ENDPOINT_PATTERNS)),
)

# A scope ends at a blank line or before a config file section header.
_SCOPE_END_PATTERN = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]{1,80}\])")
_MATCH_TYPE = pa.struct(dict.fromkeys(("start", "kind", "end", "scope"), pa.int32()))


def find_secrets(docs_df: DataFrame, max_gap: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Scan documents for credentials and return ``(doc_id, spans)`` for every input row.

    Each span is ``(kind, start, end, is_weak)``, with code point offsets and an exclusive end. Spans are sorted by
    start, then by ``CREDENTIAL_RULES`` order. A weak secret is reported if an identifier or endpoint is within
    ``max_gap`` characters in the same scope; a weak identifier or endpoint likewise requires a nearby secret.
    Overlapping matches are not linked, and a weak match inside a strong one is not reported again.

    Null or empty texts have no spans. Duplicate rows and rows with a null ID are preserved. Other columns are ignored.
    Only positions are stored and shuffled, never the secrets themselves.
    """
    configure_arrow_batch_size(docs_df.sparkSession)
    scanned_df = materialize(
        docs_df.select(document_key(), _extract_matches(F.col("text")).alias("parts")),
        "credential-parts",
    )
    linked_df = _find_linked_weak_matches(
        scanned_df.select("document", F.explode("parts").alias("part")), max_gap
    )
    strong_matches = F.filter(
        "parts", lambda match: ~_get_rule_attribute(match, "is_weak")
    )
    spans = F.transform(
        F.sort_array(F.concat(strong_matches, F.coalesce("linked", F.array()))),
        lambda match: F.struct(
            _get_rule_attribute(match, "name").alias("kind"),
            match.start.alias("start"),
            match.end.alias("end"),
            _get_rule_attribute(match, "is_weak").alias("is_weak"),
        ),
    )
    return scanned_df.join(linked_df, "document", "left").select(
        "document.doc_id", spans.alias("spans")
    )


def _find_linked_weak_matches(matches_df: DataFrame, max_gap: int) -> DataFrame:
    """Collect each document's weak matches that have a complementary match nearby.

    The interval join is binned by position, so only neighbouring matches are compared even in a large credential dump.
    """
    match, other = F.col("part"), F.col("other")
    bins = F.sequence(
        int_div(match.start, max_gap + 1), int_div(match.end + max_gap, max_gap + 1)
    )
    binned_df = matches_df.select(
        "document", match.scope.alias("scope"), F.explode(bins).alias("bin"), "part"
    )
    other_df = binned_df.toDF("other_document", "other_scope", "other_bin", "other")

    key_conditions = [
        F.col(name) == F.col(f"other_{name}") for name in ("document", "scope", "bin")
    ]
    is_near = F.greatest(match.start - other.end, other.start - match.end).between(
        0, max_gap
    )
    is_complementary = (_get_rule_attribute(match, "role") == _SECRET) != (
        _get_rule_attribute(other, "role") == _SECRET
    )
    linked_df = binned_df.where(_get_rule_attribute(match, "is_weak")).join(
        other_df, [*key_conditions, is_near, is_complementary], "left_semi"
    )
    return linked_df.groupBy("document").agg(F.collect_set("part").alias("linked"))


def _get_rule_attribute(match: Column, attribute: str) -> Column:
    return F.lit([getattr(rule, attribute) for rule in CREDENTIAL_RULES])[match.kind]


def _extract_matches(text: Column) -> Column:
    @F.arrow_udf(from_arrow_type(pa.list_(_MATCH_TYPE)))
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_scan_slice(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return scan_texts(text)


def _scan_slice(texts: pa.Array) -> pa.Array:
    """Use RE2 as a fast prefilter to find which rules match each text, then locate matches for those rules only."""
    rule_masks = [
        pc.match_substring_regex(texts, rule.pattern).to_pylist()
        for rule in CREDENTIAL_RULES
    ]
    rule_indices_by_text = (
        [index for index, has_match in enumerate(flags) if has_match]
        for flags in zip(*rule_masks, strict=True)
    )
    matches = [
        _locate_matches(text.as_py(), rule_indices) if rule_indices else []
        for text, rule_indices in zip(texts, rule_indices_by_text, strict=True)
    ]
    return pa.array(matches, pa.list_(_MATCH_TYPE))


def _locate_matches(
    text: str, rule_indices: list[int]
) -> list[tuple[int, int, int, int]]:
    scope_ends = [match.start() for match in _SCOPE_END_PATTERN.finditer(text)]
    matches = []
    strong_match_mask = bytearray(len(text))
    for rule_index in rule_indices:
        rule = CREDENTIAL_RULES[rule_index]
        for start, end in (
            match.span()
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if rule.accepts(match)
        ):
            if not rule.is_weak:
                strong_match_mask[start:end] = b"\1" * (end - start)
            elif strong_match_mask[end - 1]:
                continue
            matches.append((start, rule_index, end, bisect_right(scope_ends, start)))
    return matches
