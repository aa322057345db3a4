"""Finding benchmark text in a training corpus by winnowing.

Words are hashed in short runs, and of each stretch of neighbouring runs only
the smallest hash is kept as a fingerprint. Any passage as long as the window
that a document shares with a benchmark item contains the same fingerprint in
both, so joining the fingerprints misses no shared passage. Each match is then
extended word by word, and only passages that fill a whole window count.

Everything runs as DataFrame functions. Documents meet only the fingerprints of
the benchmark, so the corpus itself is never joined to itself.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.rowkeys import KEY, with_text_keys
from pricepanel.llm.scratch import Scratch

RUN_WORDS = 5
# ASCII characters that separate words; all others, and non-ASCII ones, belong to words.
_SEPARATORS = "".join(chr(c) for c in range(128) if not (chr(c).isdigit() or chr(c).isalpha()))


def words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters and digits and of non-ASCII characters, A-Z in lower case."""
    plain = F.translate(text, string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + " " * len(_SEPARATORS))
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, also where ``use`` reads it once per array element."""
    return F.transform(F.array(value), use)[0]


def _runs(tokens: Column, length: int) -> Column:
    """The hash of each run of ``length`` words, in order."""

    def of(hashes: Column) -> Column:
        count = F.size(hashes) - (length - 1)
        return F.when(count > 0, F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(hashes, i, length)))).otherwise(
            F.array().cast("array<bigint>")
        )

    return _once(F.transform(tokens, lambda w: F.xxhash64(w)), of)


def _smallest(runs: Column, window: int) -> Column:
    """The distinct smallest hashes of each ``window`` neighbouring runs; none if there are fewer."""

    def of(all_runs: Column) -> Column:
        count = F.size(all_runs) - (window - 1)
        lows = F.transform(F.sequence(F.lit(1), count), lambda i: F.array_min(F.slice(all_runs, i, window)))
        return F.when(count > 0, F.array_distinct(lows)).otherwise(F.array().cast("array<bigint>"))

    return _once(runs, of)


def _context(tokens: Column, at: Column, run: int, reach: int, edge: str) -> Column:
    """The run of words that starts at ``at`` (from 0) with ``reach`` words on both sides; ``edge`` stands beyond the text."""
    pad = F.array_repeat(F.lit(edge), reach)
    return F.slice(F.concat(pad, tokens, pad), at + 1, run + 2 * reach)


def _equal_words(left: Column, right: Column) -> Column:
    """How many words agree from the start on."""
    return F.coalesce(F.nullif(F.array_position(F.zip_with(left, right, lambda x, y: x == y), F.lit(False)), F.lit(0)) - 1, F.size(left))


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``(id_col, n_words, n_hit, items)`` for every row of ``docs``.

    A window is ``window`` consecutive words of a benchmark item, or the whole
    item if it is shorter. ``n_hit`` counts the document's words inside any
    occurrence of a window, and ``items`` lists the items concerned, sorted as
    strings. Null and empty texts have no words; items without words match
    nothing, and an item without an id hits words but is not listed. Each row is
    judged by its own text, so ids may be missing or repeated. Other columns are
    not read. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "decontaminate")
    items = scratch.save(
        benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("tokens"))
        .where("size(tokens) > 0").withColumn("window", F.least(F.size("tokens"), F.lit(window))), "items",
    )
    # At most one length for each possible item shorter than the window, and the window itself.
    lengths = sorted(r["window"] for r in items.select("window").distinct().collect()) or [window]
    shape = {n: (min(RUN_WORDS, n), n - min(RUN_WORDS, n) + 1) for n in lengths}

    docs = with_text_keys(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))).withColumnsRenamed({"id": "name", KEY: "id"})
    prints = docs.select("name", "id", _once(words(F.col("text")), lambda tokens: F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        *[_smallest(_runs(tokens, run), wide).alias(f"prints_{n}") for n, (run, wide) in shape.items()],
    )).alias("p"))
    prints = scratch.save(prints.select("name", "id", "p.*"), "prints")

    found = []
    for n, (run, wide) in shape.items():
        reach = n - run
        grams = items.where(F.col("window") == n).withColumn("runs", _runs(F.col("tokens"), run))
        contexts = scratch.save(
            grams.select("item", "tokens", _smallest(F.col("runs"), wide).alias("kept"), F.posexplode("runs").alias("at", "run"))
            .where(F.array_contains("kept", F.col("run")))
            .groupBy("run", _context(F.col("tokens"), F.col("at"), run, reach, " ").alias("theirs"))
            .agg(F.collect_set("item").alias("items")), "contexts",
        )
        keys = scratch.save(contexts.select("run").distinct(), "runs")
        suspects = scratch.save(
            prints.select("id", F.explode(f"prints_{n}").alias("run")).join(keys, "run", "left_semi").select("id").distinct(), "suspects"
        )
        places = (
            docs.join(suspects, "id", "left_semi")
            .select("id", words(F.col("text")).alias("tokens"))
            .select("id", "tokens", F.posexplode(_runs(F.col("tokens"), run)).alias("at", "run"))
            .join(contexts, "run")
            .select("id", "at", "items", "theirs", _context(F.col("tokens"), F.col("at"), run, reach, "").alias("ours"))
        )
        before = _equal_words(F.reverse(F.slice("ours", 1, reach)), F.reverse(F.slice("theirs", 1, reach))) if reach else F.lit(0)
        after = _equal_words(F.slice("ours", 1 + reach, run + reach), F.slice("theirs", 1 + reach, run + reach))
        found.append(
            places.select("id", "items", "at", before.alias("before"), after.alias("after"))
            .where((F.col("after") >= run) & (F.col("before") + F.col("after") >= n))
            .select("id", "items", F.sequence(F.col("at") - F.col("before"), F.col("at") + F.col("after") - 1).alias("span"))
        )
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)
    hits = scratch.save(
        spans.groupBy("id").agg(F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
        .select("id", F.size(F.array_distinct(F.flatten("spans"))).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")),
        "hits",
    )
    return prints.join(hits, "id", "left").select(
        F.col("name").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
