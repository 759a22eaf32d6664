"""How far each source's use of terms diverges from that of other sources in its language.

Every (source, count level) is an indicator column over the terms of a language. The product
of these columns with their transpose holds, for each pair of sources, the joint table of
their levels: how many terms occur so often in one and so often in the other. A level fixes a
term's smoothed share of its source, so each cell of a joint table has a price, the difference
of the two shares, and pricing the tables gives every distance without comparing term by term.

The products are computed in blocks of terms of similar frequency, which have few levels, and
in blocks of sources. All sums are integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.batches import read_columns, slices, texts
from headway.operators.joins import broadcast_if_small
from headway.session import checkpoint_dir

# Documents of a language that a term must occur in.
LEAST_DOCS = 30
# A share is counted in these parts, with this much added to every count.
SHARE_PARTS, SMOOTHING = 1_000_000_000, 5
TOP_TERMS = 50

# Terms and sources in one block, and indicator columns on each side of a product.
TERM_BLOCK, SOURCE_BLOCK, MOST_COLUMNS = 1024, 64, 1024

LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of letters and characters beyond ASCII in UTF-8, with A-Z in lower case."""
    return text.encode().translate(LETTERS).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with the term); nulls count as ''.

    A row with a null term stands for each group, so groups without terms are kept. Terms are
    counted within slices of texts before the shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
                for lang, source, text in zip(texts(part, "lang"), texts(part, "source"), texts(part, "text")):
                    every, own = groups.setdefault((lang, source), (Counter(), Counter()))
                    words = terms_of(text)
                    every.update(words)
                    own.update(set(words))
                for (lang, source), (every, own) in groups.items():
                    terms = [None, *every]
                    columns = [[lang] * len(terms), [source] * len(terms), [t and t.decode() for t in terms]]
                    counts = [[0, *every.values()], [0, *map(own.__getitem__, every)]]
                    yield pa.record_batch(
                        [*(pa.array(c, pa.string()) for c in columns), *(pa.array(c, pa.int64()) for c in counts)],
                        ["lang", "source", "term", "n", "docs"],
                    )

    found = docs.select("text", "lang", "source").mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str, kept: str) -> Column:
    """The smoothed share of ``count`` among ``total`` occurrences of ``kept`` terms, in whole parts."""
    parts = f"{SHARE_PARTS}BD * ({count} + {SMOOTHING})"
    return F.expr(f"1 + cast(({parts}) div ({total} + {SMOOTHING} * {kept}) as long)")


def indicators(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-hot columns for the levels of each source, with their prices and each source's first column.

    ``prices`` has a row for each term and a column for each source; equal levels of a source
    have equal prices.
    """
    terms, sources = prices.shape
    base = np.arange(sources) * (SHARE_PARTS + 2)
    levels, at = np.unique(prices + base, return_inverse=True)
    first = np.searchsorted(levels, base)
    hot = np.zeros((terms, len(levels)), np.float32)
    hot[np.arange(terms)[:, None], at.reshape(prices.shape)] = 1
    return hot, levels % (SHARE_PARTS + 2), first


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each source of ``left`` and of ``right`` the summed differences of their prices over all terms."""
    if len(left) > 1 and max(left.shape[1], right.shape[1]) * len(left) > MOST_COLUMNS:
        if max(sum(len(np.unique(c)) for c in side.T) for side in (left, right)) > MOST_COLUMNS:
            half = len(left) // 2
            return distances(left[:half], right[:half]) + distances(left[half:], right[half:])
    (a, price_a, first_a), (b, price_b, first_b) = indicators(left), indicators(right)
    # The joint tables of all pairs at once. Single precision is exact for these few terms.
    joint = (a.T @ b).astype(np.int64)
    priced = joint * np.abs(price_a[:, None] - price_b[None])
    return np.add.reduceat(np.add.reduceat(priced, first_a, axis=0), first_b, axis=1)


def _pair_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (another source) and value, from terms with their shares in ``sources``.

    The list of sources goes to every task. It is small beside the result, which has a row for
    each pair of them.
    """
    absent: dict[str, dict[str, int]] = {}
    for r in groups.where("kept > 0").orderBy("lang", "source").collect():
        absent.setdefault(r["lang"], {})[r["source"]] = r["absent"]
    held = terms.sparkSession.sparkContext.broadcast(absent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs):
                own = batch.filter(pa.array(langs == lang))
                names = list(held.value[lang])
                at = {name: k for k, name in enumerate(names)}
                blocks = [slice(k, k + SOURCE_BLOCK) for k in range(0, len(names), SOURCE_BLOCK)]
                sums = {(a, b): 0 for a in range(len(blocks)) for b in range(a, len(blocks))}
                for k in range(0, own.num_rows, TERM_BLOCK):
                    part = own.column("sources").slice(k, TERM_BLOCK)
                    found = part.flatten()
                    prices = np.tile(np.array(list(held.value[lang].values()), np.int64), (len(part), 1))
                    row = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                    prices[row, [at[s] for s in found.field("source").to_pylist()]] = found.field("p").to_numpy()
                    for a, b in sums:
                        sums[a, b] = sums[a, b] + distances(prices[:, blocks[a]], prices[:, blocks[b]])
                for (a, b), value in sums.items():
                    x, y = (i.ravel() for i in np.indices(value.shape))
                    of_a, of_b = [names[blocks[a]][i] for i in x], [names[blocks[b]][i] for i in y]
                    for source, item in ((of_a, of_b), (of_b, of_a))[: 1 + (a != b)]:
                        columns = [pa.array(c, pa.string()) for c in ([lang] * len(x), source, item)]
                        yield pa.record_batch([*columns, pa.array(value.ravel())], ["lang", "source", "item", "value"])

    # Neighbours in this order have similar counts, so that a block of terms has few levels.
    near = terms.sortWithinPartitions("lang", "lang_n")
    found = near.select("lang", "sources").mapInArrow(run, "lang string, source string, item string, value long")
    none = groups.where("kept = 0").select("lang", "source")
    none = none.join(none.withColumnRenamed("source", "item"), "lang").withColumn("value", F.lit(0).cast("long"))
    return found.union(none).where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others, and by which terms.

    Reads text, lang and source of ``docs``; nulls count as empty strings, and each row counts,
    repeated or not. A language keeps the terms that at least ``least_docs`` of its documents
    hold. Returns lang, source, part, item, value and rank. Part ``pair`` has a row for each
    other source, with the summed difference between the smoothed shares of all kept terms
    (0 without any). Part ``term`` has the ``top`` terms whose share in the source exceeds
    that in the language most. Ranks go by falling value, then by item. An empty table gives
    no rows.
    """
    checkpoint_dir(docs.sparkSession)
    by_source = F.collect_list(F.struct("source", "n")).alias("sources")  # one entry for each source
    terms = term_counts(docs).groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), by_source)
    terms = terms.where((F.col("docs") >= least_docs) | F.col("term").isNull()).checkpoint()
    langs = terms.groupBy("lang").agg(F.count("term").alias("kept"), F.sum("lang_n").alias("lang_total"))
    each = terms.select("lang", "term", "lang_n", F.inline("sources"))
    groups = each.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang")
    groups = groups.withColumn("absent", F.when(F.col("kept") > 0, share("0", "total", "kept"))).checkpoint()

    priced = each.where("term is not null").join(broadcast_if_small(groups), ["lang", "source"])
    priced = priced.withColumn("p", share("n", "total", "kept")).withColumn("q", share("lang_n", "lang_total", "kept"))
    shares = priced.groupBy("lang", "term", "lang_n").agg(F.collect_list(F.struct("source", "p")).alias("sources"))
    pairs = _pair_distances(shares, groups).withColumn("part", F.lit("pair"))
    above = priced.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    above = above.select("*", F.lit("term").alias("part"), rank).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select("*", rank).select(*columns).union(above.select(*columns))


def document_divergence(spark: SparkSession, base: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence(read_columns(spark, base, "documents", "text", "lang", "source"))
