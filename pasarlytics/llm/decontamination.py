"""Find and remove passages that documents share with benchmark items.

All items form one generalised suffix automaton over their words. A task streams
a document's words through it and knows at each word how long a run of words,
ending there, some item also has. Words that no item has end every match, so
only stretches of known words long enough for a match are streamed.

An automaton has a bounded number of item words. A larger benchmark makes
several; documents pass through them one after the other, and each adds its finds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pasarlytics.llm.common import DOCUMENT_COLUMNS, read, slices

WINDOW_WORDS = 13
#: A document is contaminated if at least one in so many of its words is shared.
COVERAGE_PARTS = 20
AUTOMATON_WORDS = 200_000
#: ASCII other than digits and letters parts words; everything beyond ASCII belongs to them.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
TO_WORDS = bytes(32 if c in SEPARATORS else c for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(TO_WORDS).split()


class ItemAutomaton:
    """Suffix automaton over the words of many items.

    A match counts if it has ``window`` words, or all words of a shorter item.
    """

    def __init__(self, items: Iterable[tuple[int, Sequence[bytes]]], window: int = WINDOW_WORDS):
        self.window = self.shortest = window
        self.codes: dict[bytes, int] = {}
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.lengths, self.items = [-1], [0], [set()]
        self.whole: list[list[tuple[int, int]]] = [[]]  # ends of short items: words, item
        coded = [(item, [self.codes.setdefault(word, len(self.codes)) for word in words])
                 for item, words in items if words]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        for item, codes in coded:
            state = 0
            for code in codes:
                state = self.steps[state][code]
                above = state
                while above > 0 and item not in self.items[above]:
                    self.items[above].add(item)
                    above = self.links[above]
            if len(codes) < window:
                self.whole[state].append((len(codes), item))
                self.shortest = min(self.shortest, len(codes))
        # Where to go from each state, so that no word climbs a long chain of links: the state of its last
        # ``window`` words, and the nearest one at which a short item ends.
        self.last_window, self.short_item = [0] * len(self.steps), [0] * len(self.steps)
        for state in sorted(range(1, len(self.steps)), key=self.lengths.__getitem__):
            link = self.links[state]
            self.last_window[state] = self.last_window[link] if self.lengths[link] >= window else state
            self.short_item[state] = state if self.whole[state] else self.short_item[link]

    def _add(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.lengths.append(length)
        self.links.append(link)
        self.items.append(set())
        self.whole.append([])
        return len(self.steps) - 1

    def _extend(self, last: int, code: int) -> int:
        """State for the text of ``last`` with one more word; it may exist from another item."""
        known = self.steps[last].get(code)
        if known is not None and self.lengths[known] == self.lengths[last] + 1:
            return known
        new = None if known is not None else self._add(self.lengths[last] + 1, {}, 0)
        state = last
        while new is not None and state >= 0 and code not in self.steps[state]:
            self.steps[state][code] = new
            state = self.links[state]
        if state < 0:
            return new
        target = self.steps[state][code]
        if self.lengths[target] > self.lengths[state] + 1:
            target = self._split(state, code, target)
        if new is None:
            return target
        self.links[new] = target
        return new

    def _split(self, state: int, code: int, target: int) -> int:
        """Give the shorter texts of ``target`` a state of their own."""
        copy = self._add(self.lengths[state] + 1, dict(self.steps[target]), self.links[target])
        self.links[target] = copy
        while state >= 0 and self.steps[state].get(code) == target:
            self.steps[state][code] = copy
            state = self.links[state]
        return copy

    def find(self, words: Sequence[bytes]) -> list[tuple[int, int, list[int]]]:
        """Matches as ``(first word, word after the last, items that have it)``."""
        known = np.fromiter(map(self.codes.__contains__, words), bool, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]])))
        found = []
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start >= self.shortest:
                found += self._stream(words, start, end)
        return found

    def _stream(self, words: Sequence[bytes], start: int, end: int) -> Iterator[tuple[int, int, list[int]]]:
        state, length = 0, 0
        for at in range(start, end):
            code = self.codes[words[at]]
            while state > 0 and code not in self.steps[state]:
                state = self.links[state]
                length = self.lengths[state]
            state = self.steps[state].get(code, 0)
            length = length + 1 if state else 0
            if length < self.shortest:
                continue
            if length >= self.window:
                yield at + 1 - self.window, at + 1, sorted(self.items[self.last_window[state]])
            above = self.short_item[state]
            while above > 0:
                for size, item in self.whole[above]:
                    if size <= length:
                        yield at + 1 - size, at + 1, [item]
                above = self.short_item[self.links[above]]


def build_automata(items: DataFrame, window: int, limit: int = AUTOMATON_WORDS) -> Iterator[ItemAutomaton]:
    """Automata of at most ``limit`` words over ``item_id`` and ``text``; long items are cut with an overlap."""
    held, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        words = words_of(row[1])
        for start in range(0, max(1, len(words) - window + 1), limit):
            part = words[start:start + limit + window - 1]
            if held and size + len(part) > limit:
                yield ItemAutomaton(held, window)
                held, size = [], 0
            held.append((row[0], part))
            size += len(part)
    yield ItemAutomaton(held, window)


MATCHES = "array<struct<start: int, end: int, items: array<bigint>>>"


def matcher(items: DataFrame, window: int = WINDOW_WORDS,
            automaton_words: int = AUTOMATON_WORDS) -> Callable[[str | None], tuple[int, list[dict]]]:
    """For use in tasks: the number of words of a text and the ranges of them that it shares with ``items``."""
    context = items.sparkSession.sparkContext
    automata = [context.broadcast(x) for x in build_automata(items, window, automaton_words)]

    def match(text: str | None) -> tuple[int, list[dict]]:
        words = words_of(text)
        return len(words), [found for automaton in automata for found in _joined(automaton.value.find(words))]

    return match


def find_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, keep_text: bool = True,
                 automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """``docs`` with ``word_count`` and ``matches``: the word ranges it shares with ``items``.

    A range covers each occurrence of ``window`` consecutive words of an item, or
    of a whole item with fewer; touching ranges are one, with the ids of all
    their items. Null texts and items have no words; items without an id match
    but are not named. With ``keep_text`` off, the text is left out of the result.
    """
    match = matcher(items, window, automaton_words)
    out = docs.select("*", F.lit(0).alias("word_count"), F.array().cast(MATCHES).alias("matches"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, matches = zip(*map(match, batch.column("text").to_pylist()))
            columns = dict(zip(batch.schema.names, batch.columns))
            if not keep_text:
                del columns["text"]
            kind = batch.schema.field("matches").type
            columns |= {"word_count": pa.array(counts, pa.int32()), "matches": pa.array(matches, kind)}
            yield pa.RecordBatch.from_pydict(columns)

    return out.mapInArrow(scan, out.schema if keep_text else out.drop("text").schema)


def _joined(matches: list[tuple[int, int, list[int]]]) -> list[dict]:
    ranges: list[dict] = []
    for start, end, items in sorted(matches, key=lambda match: match[:2]):
        if not ranges or start > ranges[-1]["end"]:
            ranges.append({"start": start, "end": end, "items": set()})
        ranges[-1]["end"] = max(end, ranges[-1]["end"])
        ranges[-1]["items"].update(item for item in items if item is not None)
    return [{**found, "items": sorted(found["items"])} for found in ranges]


def judge_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_hit``, ``items`` (ids, sorted as text) and ``contaminated``.

    A document is contaminated if words shared with items make up a twentieth of it.
    """
    found = find_matches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), items, keep_text=False)
    places = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["end"] - 1)))
    names = F.transform(F.array_distinct(F.flatten(F.col("matches.items"))), lambda item: item.cast("string"))
    return found.select(
        "doc_id", F.col("word_count").cast("long").alias("n_words"),
        F.size(F.array_distinct(places)).cast("long").alias("n_hit"), F.array_sort(names).alias("items")) \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * COVERAGE_PARTS >= F.col("n_words")))


def without_ranges(text: str, ranges: list[dict]) -> str:
    """The text without these ranges of words; what lies between words around them stays."""
    raw = text.encode("utf-8", "surrogatepass")
    is_word = np.frombuffer(raw.translate(TO_WORDS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], is_word, [False]])))
    starts, ends = edges[::2], edges[1::2]
    kept, at = [], 0
    for found in sorted(ranges, key=lambda found: found["start"]):
        kept.append(raw[at:max(at, int(starts[found["start"]]))])
        at = max(at, int(ends[found["end"] - 1]))
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def remove_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents without benchmark passages, in the columns of documents.

    A contaminated document (see :func:`judge_overlap`) goes. From any other,
    each range of words that it shares with an item is cut out.
    """
    docs, match = docs.select(*DOCUMENT_COLUMNS), matcher(items)

    # Matching and cutting are one step: each further one takes another Python worker for every running task.
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, matches = zip(*map(match, batch.column("text").to_pylist()))
            if not any(matches):
                yield batch
                continue
            hits = [len({at for m in found for at in range(m["start"], m["end"])}) for found in matches]
            rows = [row for row, hit, count in zip(zip(batch.to_pylist(), matches), hits, counts)
                    if not hit or hit * COVERAGE_PARTS < count]
            for row, found in rows:
                if found:
                    row["text"] = without_ranges(row["text"], found)
                    row["n_chars"] = len(row["text"])
            yield pa.RecordBatch.from_pylist([row for row, _ in rows], schema=batch.schema)

    return docs.mapInArrow(cut, docs.schema)


def run_judge_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document shares with the benchmark, with a digest of the items."""
    found = judge_overlap(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
