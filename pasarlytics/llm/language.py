"""Tell the language of texts by fusing four kinds of evidence in Bayes' rule.

* the text: likelihood of its three-byte sequences under each language,
* the language that its markup or record declares,
* the suffix of its address (``.fr``),
* the languages that its host mostly has.

What a declaration or suffix is worth is counted over the whole table, from the
languages that texts alone suggest. Host priors are smoothed towards their
suffix, and those towards the whole table, so a host with few texts says little.
All counts are grouped aggregations; texts are read once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from pasarlytics.llm.common import DOCUMENT_COLUMNS, read, saved, slices

BUCKETS = 1 << 16
#: Letters to fit each language on, at most so many of them from the start of one text.
SAMPLE_LETTERS = 1_000_000
TEXT_LETTERS = 20_000
#: A language with less text than this cannot be told by its sequences.
LEAST_LETTERS = 1000
#: Neighbouring sequences overlap, so a text counts as this many independent ones at most.
INDEPENDENT = 60.0
SMOOTHING = 20.0
MIN_CONFIDENCE = 0.5
UNKNOWN = "und"


def sequence_codes(raw: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes that begin at each place but the last two."""
    wide = raw.astype(np.uint32)
    return ((wide[:-2] * 0x9E3B + wide[1:-1] * 0x85EB + wide[2:] * 0xC2B3) * 0x2C1B >> 7) & (BUCKETS - 1)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "surrogatepass"), np.uint8)


def language_tag(declared: Column) -> Column:
    """The language of a tag such as ``pt-BR``, in small letters; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(declared, F.lit("")), "^ *([A-Za-z]+)", 1))


def fit_text_model(samples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and log-likelihoods (``BUCKETS`` rows) from rows of ``lang`` and ``text``.

    Each language has a sample of its own, of about ``SAMPLE_LETTERS``, so rare
    ones are learned as well. Only those with under ``LEAST_LETTERS`` are left out.
    Spellings of a tag (``en``, ``EN``, ``en-GB``) are one language.
    """
    known = samples.select(language_tag(F.col("lang")).alias("lang"), "text").where("lang != '' and text is not null").select(
        "lang", F.substring("text", 1, TEXT_LETTERS).alias("text"))
    letters = {row["lang"]: row["letters"] for row in known.groupBy("lang").agg(
        F.sum(F.length("text")).alias("letters")).where(F.col("letters") >= LEAST_LETTERS).collect()}
    found = sorted(letters)
    counts = np.full((len(found), BUCKETS), 0.05, np.float32)
    if found:
        shares = {lang: min(1.0, SAMPLE_LETTERS / n) for lang, n in letters.items()}
        places = {lang: place for place, lang in enumerate(found)}
        for batch in known.sampleBy("lang", shares, seed=1).toArrow().to_batches():
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                np.add.at(counts[places[lang]], sequence_codes(_bytes(text)), 1)
    totals = counts.sum(axis=1, dtype=np.float64, keepdims=True)
    return found, np.ascontiguousarray(np.log(counts / totals.astype(np.float32)).T)


def with_text_scores(texts: DataFrame, model: np.ndarray) -> DataFrame:
    """``texts`` with ``scores`` (log-likelihood of each language, or null without letters) for ``text``."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    kept = [name for name in texts.columns if name != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = []
            for text in batch.column("text").to_pylist():
                codes = sequence_codes(_bytes(text)) if text and any(map(str.isalpha, text)) else ()
                scores.append(shared.value[codes].mean(axis=0, dtype=np.float64) * min(len(codes), INDEPENDENT)
                              if len(codes) else None)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept),
                                              pa.array(scores, pa.list_(pa.float64()))], names=[*kept, "scores"])

    schema = texts.drop("text").schema.add("scores", ArrayType(DoubleType()))
    return texts.select(*kept, "text").mapInArrow(score, schema)


def identify_languages(texts: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Language and confidence of each row by all evidence.

    ``texts`` has ``text``, ``declared`` (a language tag) and ``host``; its other
    columns are passed on. Adds ``language`` and ``confidence``, the posterior
    probability. Text without letters says nothing: its ``language`` is ``und``
    and its confidence 0, whatever is declared. The same goes for text declared in a
    language that had too little text to be learned. No declaration and a null host
    say nothing. Repeated rows get the same answer; an empty
    table gives no rows.
    """
    langs, likelihoods = model
    kept = [name for name in texts.columns if name not in ("text", "declared", "host")]
    if not langs:
        return texts.select(*kept, F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"))
    declared = language_tag(F.col("declared"))
    host = F.lower(F.coalesce("host", F.lit("")))
    rows = saved(with_text_scores(texts.select(
        F.struct(*kept).alias("kept"), declared.alias("declared"), host.alias("host"),
        F.regexp_extract(host, r"\.([^.:]+)(:\d*)?$", 1).alias("suffix"),
        F.when(declared.isin("", *langs), F.col("text")).alias("text")), likelihoods),
        "language-scores").withColumn("hint", F.array_position("scores", F.array_max("scores")))
    n = len(langs)

    def counts(*keys: str) -> DataFrame:
        return rows.where("hint is not null").groupBy(*keys).agg(
            *[F.count_if(F.col("hint") == i + 1).alias(f"n{i}") for i in range(n)])

    table = {row["declared"]: [row[f"n{i}"] for i in range(n)] for row in counts("declared").where(F.col("declared").isin("", *langs)).collect()}
    totals = np.array([*table.values(), [0] * n]).sum(axis=0)
    overall = (totals + 1) / (totals + 1).sum()
    worth = {tag: [(table.get(tag, [0] * n)[i] + 1) / (totals[i] + n + 1) for i in range(n)] for tag in langs}

    by_host = counts("host", "suffix")
    by_suffix = by_host.groupBy("suffix").agg(*[F.sum(f"n{i}").alias(f"s{i}") for i in range(n)])
    priors = by_host.join(_smoothed(by_suffix, "s", [F.lit(float(p)) for p in overall]), "suffix")
    priors = _smoothed(priors, "n", [F.col(f"s{i}") for i in range(n)]).select(
        "host", F.array(*[F.col(f"n{i}") for i in range(n)]).alias("prior"))
    said = texts.sparkSession.createDataFrame(
        [(tag, [float(share) for share in worth[tag]]) for tag in langs], "declared string, said array<double>")
    nothing = F.array(*[F.lit(1.0)] * n)
    fused = F.zip_with("scores", F.zip_with("prior", F.coalesce("said", nothing),
                                            lambda prior, word: F.log(prior * word)), lambda a, b: a + b)
    best = F.array_max(F.zip_with("fused", F.array(*map(F.lit, langs)), lambda score, name: F.struct(
        score.alias("score"), name.alias("name"))))
    return rows.join(priors, "host", "left").join(F.broadcast(said), "declared", "left").withColumn("fused", fused).withColumn("best", best).select(
        "kept.*",
        F.coalesce("best.name", F.lit(UNKNOWN)).alias("language"),
        F.coalesce(1 / F.aggregate("fused", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("best.score"))),
                   F.lit(0.0)).alias("confidence"))


def _smoothed(counts: DataFrame, name: str, towards: Sequence[Column]) -> DataFrame:
    """Counts ``name0``, ``name1``... as shares, pulled towards others the more the fewer there are."""
    columns = [F.col(f"{name}{i}") for i in range(len(towards))]
    total = sum(columns[1:], columns[0]) + SMOOTHING
    return counts.withColumns({f"{name}{i}": (column + SMOOTHING * other) / total
                               for i, (column, other) in enumerate(zip(columns, towards))})


def document_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_hash``, ``language`` and ``confidence`` of documents; sources stand for hosts."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_hash().alias("row_hash"), "text",
                        F.col("lang").alias("declared"), F.col("source").alias("host"))
    return identify_languages(texts, fit_text_model(docs))


def row_hash() -> Column:
    return F.xxhash64("text", "lang", "source")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents whose language is told with some confidence, in the columns of documents."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    rejected = document_languages(docs).where(F.col("confidence") < MIN_CONFIDENCE) \
        .select(F.col("doc_id").alias("bad_id"), F.col("row_hash").alias("bad_hash")).distinct()
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col("bad_id")) & (row_hash() == F.col("bad_hash")),
                     "left_anti")


def run_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, and whether it is told with enough confidence to be kept."""
    found = document_languages(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "language", "confidence", (F.col("confidence") >= MIN_CONFIDENCE).alias("accepted"))


def run_page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page, by its text, its markup's ``lang``, its address and its host."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    texts = read(spark, tables_dir, "pages").select(
        F.col("page_id").cast("long").alias("page_id"), F.regexp_replace("html", hidden, " ").alias("text"),
        F.regexp_extract("html", r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1).alias("declared"),
        F.regexp_extract("url", r"://([^/?#]*)", 1).alias("host"))
    return identify_languages(texts, fit_text_model(read(spark, tables_dir, "documents")))
