"""Detect licenses in text using prioritized signature rules.

A keyword prefilter selects the rules to evaluate, so most texts skip regex matching entirely. A
detection contained in another of equal or higher priority is suppressed: "General Public License"
within "Lesser General Public License" is not reported as a separate license.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit

from staylake.llm.batches import map_partitions, slice_batches, select_texts
from staylake.llm.license_rules import RULES, Rule
from staylake.llm.words import ALPHANUMERIC_MASK

_NORMALIZATION_TABLE = bytes(
    byte if ALPHANUMERIC_MASK[byte] else ord(" ") for byte in range(256)
).lower()
_SCHEMA = (
    "doc_id bigint, n_words bigint, detections array<struct<rule: int, label: string,"
    " priority: int, start: bigint, end: bigint, suppressed: boolean>>"
)


class Detection(NamedTuple):
    """A match of the rule at index `rule`, spanning word offsets `start` to `end` (exclusive)."""

    rule: int
    label: str
    priority: int
    start: int
    end: int
    suppressed: bool = False


class Scanner:
    """Applies `rules` to one text at a time."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = rules
        self._patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]
        self._needs = [
            [frozenset(group.split(b"|")) for group in rule.keywords.encode().split()]
            for rule in rules
        ]
        self._opened_by = defaultdict(list)
        for rule_id, keyword_groups in enumerate(self._needs):
            for word in keyword_groups[0]:
                self._opened_by[word].append(rule_id)
        self._keywords = frozenset().union(
            *(group for groups in self._needs for group in groups)
        )

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count of a UTF-8 text and its detections, ordered by position."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        keywords = self._keywords.intersection(words)
        candidate_ids = {
            rule_id for word in keywords for rule_id in self._opened_by.get(word, ())
        }
        rule_ids = [
            i
            for i in candidate_ids
            if not any(map(keywords.isdisjoint, self._needs[i]))
        ]
        if not rule_ids:
            return len(words), []
        normalized_text = f" {b' '.join(words).decode()} "
        return len(words), _resolve_overlaps(
            d for i in rule_ids for d in self._matches(i, normalized_text)
        )

    def _matches(self, rule_id: int, normalized_text: str) -> Iterator[Detection]:
        rule = self._rules[rule_id]
        start = 0
        char_offset = 0
        for match in self._patterns[rule_id].finditer(normalized_text):
            start += normalized_text.count(" ", char_offset, match.start())
            char_offset = match.start()
            yield Detection(
                rule_id, rule.label, rule.priority, start, start + match[0].count(" ")
            )


def _resolve_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Flag suppressed detections. Ties on span and priority go to the earlier rule."""
    resolved, max_ends = [], {}
    for detection in sorted(
        detections, key=lambda d: (d.start, -d.end, -d.priority, d.rule)
    ):
        is_covered = any(
            priority >= detection.priority and end >= detection.end
            for priority, end in max_ends.items()
        )
        resolved.append(detection._replace(suppressed=is_covered))
        max_ends[detection.priority] = max(
            max_ends.get(detection.priority, 0), detection.end
        )
    return resolved


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id`, `n_words`, license `detections`, `labels` and `score` for each row.

    Words are runs of letters, digits and non-ASCII characters, indexed from 0. `labels` holds the
    sorted, distinct labels of unsuppressed detections, and `score` is the highest priority divided
    by 100. Texts are scanned in full; a null or empty text has no words, no labels and a score of
    0. Duplicate rows and null ids are preserved, other columns are ignored, and empty input
    produces an empty result.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        scanner = Scanner(rules)
        for batch in slice_batches(batches):
            n_words, detections = zip(
                *map(scanner.scan, batch["text"].cast(pa.binary()).to_pylist())
            )
            yield {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "detections": detections,
            }

    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return map_partitions(select_texts(docs), scan_partition, _SCHEMA).withColumns(
        {
            "labels": array_sort(array_distinct(unsuppressed["label"])),
            "score": coalesce(array_max(unsuppressed["priority"]), lit(0)) / 100,
        }
    )
