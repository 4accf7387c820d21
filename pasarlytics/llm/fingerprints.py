"""SimHash fingerprints of texts, and the search for all fingerprints a few bits away.

The terms of a text are its pairs of neighbouring words. Each term's hash votes
on every bit, once for each time that the term occurs, and the majority sets the
bit. Texts that share terms share votes, so the share of equal bits tells how
alike two texts are: 1 for equal ones, about a half for unrelated ones.

To find fingerprints within a radius, the bits are cut into more blocks than the
radius has bits. Some of the blocks then hold no difference. One table for each
choice of such blocks brings them to the front as its key, and an equality join
in each table finds every pair.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64
WORDS = 2
BITS = WORDS * WORD_BITS
RADIUS = 3
BLOCKS = 5
#: White space parts words; in scripts that write none, each letter is a word.
WORD_BREAK = r"\s+|(?<=[฀-໿぀-ヿ㐀-鿿])"


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as an array of two longs.

    Letter case and the kind of white space don't count. Null counts as the empty
    text, which has a fingerprint of its own like any other text.
    """
    words = F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), WORD_BREAK)
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    # A variable of a lambda stands for the terms, so that they are hashed once and not for every bit.
    terms = F.transform(F.array(hashes), lambda h: F.zip_with(
        h, F.slice(h, F.lit(2), F.size(h)), lambda word, following: F.xxhash64(word, following)))
    return F.transform(terms, lambda t: F.array(
        _majority(t), _majority(F.transform(t, lambda term: F.xxhash64(term)))))[0]


def _majority(hashes: Column) -> Column:
    """A long with the bits that more than half of the hashes have set."""
    return F.transform(F.array(hashes), lambda h: F.when(F.size(h) < 1 << 16, _count_bits(h, 16))
                       .otherwise(_count_bits(h, 32)))[0]


def _count_bits(hashes: Column, lane: int) -> Column:
    """Majority by counts that lie side by side in longs, ``lane`` bits each."""
    lanes = range(0, WORD_BITS, lane)
    ones = F.lit(sum(1 << at for at in lanes))
    half = F.size(hashes) / 2

    def count(bit: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"),
                           lambda total, h: total + F.shiftrightunsigned(h, bit).bitwiseAND(ones))

    def bits(total: Column, first: Column) -> Column:
        """The bits that one long of counts decides."""
        found = F.lit(0).cast("long")
        for at in lanes:
            count = F.shiftrightunsigned(total, at).bitwiseAND((1 << lane) - 1)
            found = found.bitwiseOR(F.when(count > half, F.lit(_signed(1 << at))).otherwise(F.lit(0)))
        return F.call_function("shiftleft", found, first)

    return F.aggregate(F.transform(F.array(*map(count, range(lane))), bits), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def _signed(bits: int) -> int:
    return bits - (1 << WORD_BITS) if bits >> (WORD_BITS - 1) else bits


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(a[word].bitwiseXOR(b[word])) for word in range(1, WORDS)),
               F.bit_count(a[0].bitwiseXOR(b[0])))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - distance(a, b) / BITS


def as_text(fingerprint: Column) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(fingerprint[word]), WORD_BITS // 4, "0") for word in range(WORDS)]))


def find_within(probes: DataFrame, stored: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """``probe``, ``found`` and ``distance`` of each probe and stored fingerprint at most ``radius`` bits apart.

    Both tables have one column, ``fingerprint``. Repeated rows count once and
    nulls never match. ``blocks`` must exceed ``radius``: more blocks give longer
    keys, which fewer fingerprints share by chance, but more tables.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("the bits must be cut into more blocks than the radius has bits")
    edges = [BITS * block // blocks for block in range(blocks + 1)]
    masks = [sum((1 << edges[block + 1]) - (1 << edges[block]) for block in kept)
             for kept in combinations(range(blocks), blocks - radius)]

    def tables(fingerprints: DataFrame, name: str) -> DataFrame:
        bits = F.col("fingerprint")
        keys = F.array(*[F.struct(F.lit(table).alias("table"), *[
            bits[word].bitwiseAND(F.lit(_signed(mask >> word * WORD_BITS & (1 << WORD_BITS) - 1))).alias(f"bits{word}")
            for word in range(WORDS)]) for table, mask in enumerate(masks)])
        return fingerprints.where(bits.isNotNull()).distinct().select(bits.alias(name), F.inline(keys))

    # Merged, as the tables outgrow any estimate of their size made before the blocks are laid out.
    pairs = tables(probes, "probe").hint("merge").join(
        tables(stored, "found"), ["table", *[f"bits{word}" for word in range(WORDS)]])
    bits_apart = distance(F.col("probe"), F.col("found"))
    return pairs.where(bits_apart <= radius).select("probe", "found", bits_apart.alias("distance")).distinct()


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with lengths, checksums and fingerprints in place of ``text`` and ``edited_text``.

    Adds ``n_chars`` (code points of ``text``), ``edited_sha256``, ``fingerprint``
    and ``edited_fingerprint``. Null texts count as empty; repeated rows stay; an
    empty table gives no rows.
    """
    text, edited = (F.coalesce(F.col(name), F.lit("")) for name in ("text", "edited_text"))
    others = [F.col(f"`{name}`") for name in docs.columns
              if name not in ("text", "edited_text", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint")]
    return docs.select(
        *others, F.char_length(text).cast("long").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        fingerprint(text).alias("fingerprint"), fingerprint(edited).alias("edited_fingerprint"))
