"""How far the sources of a corpus differ in the words they use, per language.

1. Texts are cut into terms, and each term is marked with its document's language. One CountVectorizer then holds the
   vocabulary of every language at once: a term counts as another one in another language.
2. The vectorizer turns documents into sparse vectors of exact counts, and these are summed for each source.
3. Sources are compared by smoothed shares of their terms, in whole numbers. The work is cut into blocks of sources and
   terms, so no task holds a whole vocabulary or all sources.

The vocabulary is the one thing that passes through Spark's driver: all terms in at least ``least`` documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casafeed.llm import words as W
from casafeed.session import materialize

#: Shares of a source's terms are counted in parts of this.
UNIT = 1_000_000_000
#: Sources and terms that are compared in one block.
SOURCES, TERMS = 64, 4096
LARGEST = (1 << 31) - 1

#: Bytes that end a term: all of ASCII but its letters.
BREAKS = np.zeros(256, bool)
BREAKS[:128] = True
BREAKS[[*range(65, 91), *range(97, 123)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of each text, in lower case, each followed by a space and the document's language."""
    for batch in batches:
        for start, stop in W.chunks(batch["text"]):
            part = batch.slice(start, stop - start)
            words = W.find_words(part["text"], breaks=BREAKS)
            ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
            letters = LOWER[words.data[~BREAKS[words.data]]]
            terms = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(ends), pa.py_buffer(letters))
            marked = pc.binary_join_element_wise(terms, part["lang"].cast(pa.large_string()).take(pa.array(words.owners())), pa.scalar(" ", pa.large_string()))
            lists = pa.ListArray.from_arrays(pa.array(words.bounds, pa.int32()), marked.cast(pa.string()))
            yield pa.RecordBatch.from_arrays([part["lang"], part["source"], lists], ["lang", "source", "terms"])


def _sums(places: np.ndarray) -> Callable:
    """Add up the vectors of each batch by source; ``places`` numbers the terms of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pc.binary_join_element_wise(batch["lang"], batch["source"], "\0").dictionary_encode()
            owner = np.repeat(names.indices.to_numpy(), batch["indices"].value_lengths().to_numpy())
            key = owner.astype(np.int64) * len(places) + batch["indices"].flatten().to_numpy()
            found, at = np.unique(key, return_inverse=True)
            total = np.bincount(at, batch["values"].flatten().to_numpy(), len(found)).astype(np.int64)
            _, first = np.unique(names.indices.to_numpy(), return_index=True)
            rows = pa.array(first[found // len(places)])
            columns = [batch["lang"].take(rows), batch["source"].take(rows), pa.array(places[found % len(places)]), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "place", "n"])

    return run


def divergences(shares: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """Summed over all terms: the squared difference of two shares over their sum, rounded down for each term."""
    apart, both = shares[others] - shares[i], shares[others] + shares[i]
    return (apart * apart // both).sum(1)


def _compare(size: int) -> Callable:
    """Compare the sources of a block, each from ``size`` of a language, by the block's terms.

    A row without a place gives the share of terms that a source lacks.
    """

    def run(block: pa.Table) -> pa.Table:
        lang, low, high, width = (block[c][0].as_py() for c in ("lang", "low", "high", "width"))
        code, place, share = (block[c].to_numpy() for c in ("code", "place", "share"))
        head = place < 0
        order = np.argsort(code[head])
        codes = code[head][order]
        shares = np.repeat(share[head][order][:, None], width, axis=1)
        shares[np.searchsorted(codes, code[~head]), place[~head]] = share[~head]
        a, b, values = [], [], []
        for i in range(len(codes) - 1):
            others = np.arange(i + 1, len(codes))
            if low != high:  # pairs within either block of sources are compared elsewhere
                others = others[codes[others] // size != codes[i] // size]
            a.append(np.full(len(others), codes[i]))
            b.append(codes[others])
            values.append(divergences(shares, i, others))
        a, b, values = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b, values))
        return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": a, "b": b, "value": values})

    return run


def _share(n: str) -> Column:
    """Smoothed share of a term, exact for any count."""
    return F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * ({n} + 2)) div greatest(total + 2 * kept, 1)")


def _divergence(a: str, b: str) -> Column:
    return F.expr(f"({a} - {b}) * ({a} - {b}) div ({a} + {b})")


def source_divergence(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language in ``docs`` (text, lang, source) by the terms they use.

    Terms are runs of ASCII letters and all characters beyond ASCII; only A-Z are lower-cased. A language keeps the terms
    in at least ``least`` of its documents. Returns lang, source, part, item, value, rank. Part ``pair`` has every other
    source of the language, the most different first; part ``term`` the ``top`` terms that the source uses more than its
    language does. Equal values are ordered by item. Null counts as an empty text, language or source. Each repeated row
    counts. Languages that keep no term have pairs of value 0, and an empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = docs.mapInArrow(_terms, "lang string, source string, terms array<string>")
    # A vocabulary may not be empty, so a term that no text holds is put into it.
    none = spark.range(least).select(F.lit("").alias("lang"), F.lit("").alias("source"), F.array(F.lit(" ")).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=least, vocabSize=LARGEST).fit(terms.union(none))
    vocabulary = pd.DataFrame([name.partition(" ")[::2] for name in model.vocabulary], columns=["term", "lang"])
    real = vocabulary[vocabulary["term"] != ""]
    place = real.groupby("lang").cumcount()
    places = place.reindex(vocabulary.index, fill_value=-1).to_numpy()
    named = materialize(spark.createDataFrame(pa.Table.from_pandas(real.assign(place=place), preserve_index=False)), "terms")

    vectors = model.transform(terms).select("lang", "source", F.unwrap_udt("vector").alias("vector")).select("lang", "source", "vector.indices", "vector.values")
    sums = vectors.mapInArrow(_sums(places), "lang string, source string, place long, n long")
    counts = materialize(sums.groupBy("lang", "source", "place").agg(F.sum("n").alias("n")), "counts")

    # One row for each source, and for each language, with the terms counted and the terms kept.
    kept = named.groupBy("lang").agg(F.count("*").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left").na.fill(0, ["total", "kept"])
    sources = sources.withColumn("code", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1)
    sources = materialize(sources.withColumn("blocks", F.floor(F.max("code").over(Window.partitionBy("lang")) / SOURCES)), "sources")
    whole = sources.groupBy("lang").agg(F.sum("total").alias("total"), F.first("kept").alias("kept"))
    shares = counts.join(sources, ["lang", "source"]).withColumn("share", _share("n"))

    of_lang = counts.groupBy("lang", "place").agg(F.sum("n").alias("n")).join(whole, "lang").select("lang", "place", _share("n").alias("usual"))
    more = shares.join(of_lang, ["lang", "place"]).where("share > usual").join(named, ["lang", "place"])
    more = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _divergence("share", "usual").alias("value"))

    lacking = sources.withColumns({"share": _share("0"), "place": F.lit(-1).cast("long")})
    lacking = lacking.withColumn("chunk", F.explode(F.expr(f"sequence(0L, greatest(kept - 1, 0) div {TERMS})")))
    cells = shares.drop("n").withColumns({"chunk": F.expr(f"place div {TERMS}"), "place": F.col("place") % TERMS})
    columns = ["lang", "chunk", "low", "high", "code", "place", "share", "width"]
    cells = cells.unionByName(lacking).withColumns({"own": F.expr(f"code div {SOURCES}"), "other": F.explode(F.expr("sequence(0L, blocks)"))})
    cells = cells.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other"), "width": F.least(F.lit(TERMS), F.col("kept") - F.col("chunk") * TERMS)})
    compared = cells.select(columns).groupBy(columns[:4]).applyInArrow(_compare(SOURCES), "lang string, a long, b long, value long")
    compared = compared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both_ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    pairs = compared.select("lang", "value", both_ways.alias("pair")).select("lang", "value", "pair.*")
    for code, name in (("a", "source"), ("b", "item")):
        pairs = pairs.join(sources.select("lang", F.col("source").alias(name), F.col("code").alias(code)), ["lang", code])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(more.withColumn("rank", rank).where(F.col("rank") <= top))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Sources of all documents compared within each language, and the terms that mark each source."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
