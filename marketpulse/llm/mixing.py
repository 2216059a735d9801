"""Mix documents of several sources to target weights, in fixed-length blocks of words.

Each source's texts are laid end to end and cut into blocks.  The mix is a deck
of block slots, as many for each source as its target asks for.  The deck is
shuffled and dealt to output shards, so a shard's counts per source are a
multinomial draw given that the shards together meet the targets.  The k-th
slot of a source takes the block at place k of the source's pseudorandom index
permutation; a source that is needed more than once starts over, and its last
block is cut to the words still missing.  Blocks and
slots meet in a join on (source, block index).

Only built-in Spark expressions are used.  Running totals of a source are taken
within chunks of documents and then over the chunks, so a source of any size is
spread over many tasks.

Null texts have size 0 and are never taken.  Null is a source of its own and
comes last.  Every row counts as a document of its own, also when its id is null
or stands on other rows as well.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.row_keys import with_row_keys
from marketpulse.session import checkpoint_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]++"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 256
SLOTS_PER_SHARD = 4096
#: Slots of one source that one task lays out.
STRETCH_SLOTS = 16_384
#: Documents whose running totals one task works out.
CHUNK_DOCUMENTS = 50_000
ROUNDS = 16


def size_in_words(text: Column) -> Column:
    """Number of runs without ASCII white space."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: list[tuple[str | None, int]], weights: tuple[float, ...] = WEIGHTS) -> dict[str | None, float]:
    """Target words per source: all words shared by weight, at most ``MAX_REPEATS`` times a source's own.

    Sources take the weights in turn, by code point, null last.  What a source
    cannot use is shared among the others by weight until none is above its limit.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {name: weights[i % len(weights)] for i, (name, _) in enumerate(ordered)}
    limit = {name: float(MAX_REPEATS * size) for name, size in ordered}
    target = dict.fromkeys(weight, 0.0)
    left, open_weight = float(sum(size for _, size in ordered)), sum(weight.values())
    # those that reach their limit first come first; from the first that does not, none does
    by_limit = sorted(weight, key=lambda s: limit[s] / weight[s])
    for place, name in enumerate(by_limit):
        if left / open_weight * weight[name] <= limit[name]:
            unit = left / sum(weight[s] for s in by_limit[place:])
            return target | {s: unit * weight[s] for s in by_limit[place:]}
        target[name] = limit[name]
        left -= limit[name]
        open_weight -= weight[name]
    return target


def _permuted(value: Column, count: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 .. count-1: rounds of swapping a value with its mirror, or not.

    Each round mirrors the range at a keyed point; a hash of the pair, which
    both partners share, decides whether they swap.
    """
    def swap(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, i), count) - x, count)
        return F.when(F.xxhash64(seed, i, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    # never null, so that joins on it add no null check, which would work it out a second time
    return F.coalesce(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), value.cast("long"), swap), F.lit(0))


def lay_out(docs: DataFrame, id_col: str, chunks: int) -> DataFrame:
    """Add ``source_size`` and ``at``, the words of the source before the document.

    Expects ``row``, ``size`` and ``source``.  Documents are dealt to chunks by a
    hash of their id, so a chunk's order does not depend on how the table is
    stored.  Those without an id are dealt by their row.
    """
    dealt_by = F.when(F.col(id_col).isNull(), F.xxhash64("row")).otherwise(F.xxhash64(id_col))
    placed = docs.withColumn("chunk", F.pmod(dealt_by, F.lit(chunks)))
    totals = placed.groupBy("source", "chunk").agg(F.sum("size").alias("chunk_size"))
    over_chunks = Window.partitionBy("source").orderBy("chunk")
    totals = totals.select(
        F.col("source").alias("s"),
        F.col("chunk").alias("c"),
        (F.sum("chunk_size").over(over_chunks) - F.col("chunk_size")).alias("chunk_at"),
        F.sum("chunk_size").over(Window.partitionBy("source")).alias("source_size"),
    )
    within = Window.partitionBy("source", "chunk").orderBy(id_col, "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("before", F.sum("size").over(within) - F.col("size"))
    return (
        placed.join(totals, placed["source"].eqNullSafe(totals["s"]) & (placed["chunk"] == totals["c"]))
        .withColumn("at", F.col("chunk_at") + F.col("before"))
        .drop("s", "c", "chunk", "chunk_at", "before")
    )


def _plan(sizes: list[tuple[str | None, int]], weights: tuple[float, ...], block_words: int) -> list[tuple]:
    """Per source: number, name, size, target, blocks, whole blocks, whole passes, slots, slots before it, words of the last slot."""
    target, size_of = source_targets(sizes, weights), dict(sizes)
    rows, before = [], 0
    for number, name in enumerate(target):
        size = size_of[name]
        blocks = -(-size // block_words)
        passes, rest = divmod(round(target[name]), size) if size else (0, 0)
        partial = -(-rest // block_words)
        slots = passes * blocks + partial
        last = rest - (partial - 1) * block_words if partial else block_words
        rows.append((number, name, size, target[name], blocks, size // block_words, passes, slots, before, last))
        before += slots
    return rows


def draw_blocks(sources: DataFrame, slots: int, seed: int, shard_slots: int = SLOTS_PER_SHARD) -> DataFrame:
    """One row per slot: shard, source number, pass over the source, block index and, if the block is cut, its words.

    A partial pass takes the source's short last block only after all others, so
    that the words of its last slot are known beforehand.  Every source lays out
    its own slots, in stretches; a permutation of all slots deals them to shards.
    """
    last_stretch = F.floor((F.col("slots") - 1) / STRETCH_SLOTS)
    stretches = sources.where(F.col("slots") > 0).select("*", F.explode(F.sequence(F.lit(0), last_stretch)).alias("stretch"))
    first = F.col("stretch") * STRETCH_SLOTS
    dealt = stretches.repartition(max(1, -(-slots // STRETCH_SLOTS)), "number", "stretch").select(
        "*", F.explode(F.sequence(first, F.least(first + STRETCH_SLOTS, F.col("slots")) - 1)).alias("turn")
    )
    turn = F.col("turn")
    slot = _permuted(F.col("before") + turn, F.lit(slots), F.lit(seed))
    epoch = F.floor(turn / F.col("blocks"))
    place = turn % F.col("blocks")
    # a place beyond the choices is the short last block's own
    choices = F.when((epoch < F.col("passes")) | (place >= F.col("whole")), F.col("blocks")).otherwise(F.col("whole"))
    block = _permuted(place, choices, F.lit(seed) + F.col("number") + 1)
    short = (epoch >= F.col("passes")) & (place >= F.col("whole"))
    return dealt.select(
        F.floor(slot / shard_slots).alias("shard"),
        "number",
        epoch.alias("epoch"),
        F.coalesce(F.when(short, F.col("whole")).otherwise(block), F.lit(0)).alias("block"),
        F.when(turn == F.col("slots") - 1, F.col("last")).alias("words"),
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    block_words: int = BLOCK_WORDS,
    seed: int = 17,
    row_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The laid-out documents and the pieces of them that the mix takes.

    Documents: row, id, source, size, source_size, target, at.  Pieces: row, id,
    size, shard, epoch (pass over the source), start and length in words of the
    document.  ``row`` tells documents apart whose ids do not; it is taken from
    ``row_col`` or else given here.  Per source, what reaches the driver is its size.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sized = docs.select(
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), size_in_words(F.col(text_col)).alias("size"),
    ).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    plan = _plan([(r["source"], r["size"]) for r in totals], weights, block_words)
    sources = spark.createDataFrame(
        plan, "number long, name string, size long, target double, blocks long, whole long, passes long, slots long, before long, last long"
    )
    chunks = max(1, -(-sum(r["n"] for r in totals) // CHUNK_DOCUMENTS))
    named = F.broadcast(sources.select("number", F.col("name").alias("named"), "target"))
    laid = lay_out(sized, "id", chunks).join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    slots = sum(row[7] for row in plan)
    drawn = draw_blocks(sources.drop("size", "target", "name"), slots, seed)
    first, last = F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words)
    parts = laid.where(F.col("size") > 0).select("row", "id", "number", "at", "size", F.explode(F.sequence(first, last)).alias("block"))
    start = F.greatest(F.col("at"), F.col("block") * block_words)
    end = F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block_words)
    parts = parts.select(
        "row", "id", "size", "number", "block", (start - F.col("at")).alias("start"), (end - start).alias("length"),
        (start - F.col("block") * block_words).alias("skipped"),
    )
    # Spark takes the slots for few, as they are laid out from few sources; they must not be broadcast
    taken = parts.join(drawn.hint("merge"), ["number", "block"]).withColumn("length", F.least("length", F.col("words") - F.col("skipped")))
    return laid, taken.where(F.col("length") > 0).select("row", "id", "size", "shard", "epoch", "start", "length")


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options
) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    A document that one pass takes as a whole keeps its text as it is; of others
    the row holds the words taken, joined by single spaces.  A document taken in
    several passes is repeated.
    """
    keyed = with_row_keys(docs)
    document = F.col("document")
    read = keyed.select("row", document[id_col].alias("id"), document[text_col].alias("text"), document[source_col].alias("source"))
    _, pieces = mix_sources(read, "id", "text", "source", row_col="row", **options)
    taken = pieces.groupBy("row", "epoch").agg(
        F.max("size").alias("size"), F.sum("length").alias("taken"),
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("pieces"),
    )
    joined = keyed.join(taken, "row")
    # words are told apart after the join, and only in documents that are cut
    words = F.filter(F.split(document[text_col], WHITE_SPACE), lambda w: w != "")
    cut = F.flatten(F.transform(F.array(words), lambda w: F.flatten(F.transform("pieces", lambda p: F.slice(w, p["start"] + 1, p["length"])))))
    text = F.when(F.col("taken") == F.col("size"), document[text_col]).otherwise(F.array_join(cut, " "))
    return joined.select(*[text.alias(c) if c == text_col else document[c].alias(c) for c in docs.columns])
