"""Mining hard negatives: for an anchor and each of its positives, the nearest vectors with another label.

Scores are inner products, so the nearest vectors are a maximum inner product search. Anchors are
clustered by direction. Within a cluster, no member's score with a candidate can exceed a bound that
follows from the candidate's length, its angle to the cluster's centre and the cluster's width. The
candidates are sorted by that bound once for each cluster, and every member walks this shared list
from the top until the bound shows that nothing better can follow. So results are exact, and members
of narrow clusters see a small part of the list.

All anchors meet all candidates in blocks: both tables are dealt to blocks of bounded size, and a task
works on one block of each. Positives come from a first search; how well they score sets the range for
a second one, which finds the negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from vantage.llm.corpus import combined
from vantage.session import work_dir

POSITIVES, NEGATIVES = 5, 5
LOW, HIGH = 80, 100      # a negative's score, in per cent of the positive's
SCALE = 256              # components are rounded down to this fraction
CLUSTERS = 32
SAMPLE = 4096            # anchors that the clusters' centres are learned from
BLOCK = 1 << 22          # components of the candidates in a block; a quarter of that for anchors
FIRST_STEP, LAST_STEP = 128, 4096  # candidates that a walk scores together
FARTHEST = 1 << 62


def quantised(vector: Column) -> Column:
    """Whole-number components; null for a null vector and one with a null or non-finite component."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """List rows as a matrix; short ones end in zeros."""
    vectors = combined(vectors)
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def one_for_each_id(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The places of rows with different ids; of those that share one, the least by label and vector."""
    if len(np.unique(ids)) == len(ids):
        return np.arange(len(ids))
    order = np.lexsort((*vectors.T[::-1], labels, ids))
    return order[np.append(True, np.diff(ids[order]) != 0)]


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors.astype(float), axis=1)
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def cluster_centres(vectors: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Centres of up to ``CLUSTERS`` groups of directions, by k-means on the sphere."""
    units = directions(vectors)[0]
    centres = units[np.random.default_rng(5).permutation(len(units))[:CLUSTERS]]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(sums.any(axis=1)[:, None], directions(sums)[0], centres)
    return centres


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point while no sum can leave its whole numbers."""
    if len(left) and len(right) and np.abs(left).sum(axis=1).max() * float(np.abs(right).max()) >= 1 << 52:
        return left @ right.T
    return (left.astype(float) @ right.T.astype(float)).astype(np.int64)


def walk(ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, allowed, anchors: np.ndarray, lengths: np.ndarray,
         owner: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The first ``k`` candidates of every search of one cluster: (search, id, score), and how many were scored.

    ``bounds`` holds, for an anchor of length 1, the most that each candidate can score. Search i belongs to
    anchor ``owner[i]`` and takes scores from ``low[i]`` to ``high[i]``. ``allowed(a, c)`` tells which candidates c
    the anchors a may take. Higher scores come first, then smaller ids.
    """
    order = np.argsort(-bounds, kind="stable")
    held = np.zeros((3, 0), np.int64)
    worst = low.copy()       # what a candidate must score to matter
    at, step, scored = 0, FIRST_STEP, 0
    while at < len(order):
        most = lengths[owner] * bounds[order[at]]
        reachable = most + np.abs(most) * 1e-9 + 1e-3 >= worst
        active = np.flatnonzero(reachable)
        if not len(active):
            break
        seen = order[at:at + step]
        rows, place = np.unique(owner[active], return_inverse=True)
        scores = products(anchors[rows], vectors[seen])
        scored += scores.size
        scores = np.where(allowed(rows, seen), scores, -FARTHEST - 1)[place]
        search, found = np.nonzero((scores >= worst[active, None]) & (scores <= high[active, None]))
        held = np.concatenate([held, [active[search], ids[seen[found]], scores[search, found]]], axis=1)
        held = held[:, np.lexsort((held[1], -held[2], held[0]))]
        first = np.searchsorted(held[0], held[0])
        place = np.arange(held.shape[1]) - first
        full = place == k - 1
        worst[held[0, full]] = held[2, full]
        held = held[:, place < k]
        at, step = at + step, min(2 * step, LAST_STEP)
    return *held, scored


FOUND = "anchor_id long, positive_id long, id long, score long"


def search_blocks(vectors: DataFrame, wanted: DataFrame, centres: np.ndarray, same_label: bool, k: int,
                  blocks: tuple[int, int]) -> DataFrame:
    """The best ``k`` candidates of every search in each block: (anchor_id, positive_id, id, score).

    ``wanted`` has an anchor's (id, label, vector) and its ``searches``, an array of (positive_id, low, high).
    """
    width = centres.shape[1]

    def meet(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "id", "score"]
        if not (candidates.num_rows and anchors.num_rows):
            return pa.table([pa.array([], pa.int64())] * len(names), names=names)
        sides = []
        for table in (candidates, anchors):
            ids, labels = (table[c].to_numpy() for c in ("id", "label"))
            values = matrix(table["vector"], width)
            kept = one_for_each_id(ids, labels, values)
            sides.append((ids[kept], labels[kept], values[kept]))
        (ids, labels, values), (own_ids, own_labels, own) = sides
        searches = combined(anchors["searches"]).take(pa.array(kept))
        positive, low, high = (searches.flatten().field(i).to_numpy() for i in range(3))
        of_search = np.repeat(np.arange(len(own)), np.diff(searches.offsets.to_numpy()))
        (units, sizes), (own_units, own_sizes) = directions(values), directions(own)
        cluster = (own_units @ centres.T).argmax(axis=1)
        out = []
        for c in np.unique(cluster):
            members = np.flatnonzero(cluster == c)
            angle = np.arccos(np.clip(own_units[members] @ centres[c], -1, 1)).max() + 1e-7  # for rounding
            away = np.arccos(np.clip(units @ centres[c], -1, 1)) - angle
            mine = np.flatnonzero(cluster[of_search] == c)
            owner = np.searchsorted(members, of_search[mine])

            def allowed(rows: np.ndarray, seen: np.ndarray) -> np.ndarray:
                rows = members[rows]
                alike = own_labels[rows, None] == labels[seen]
                return alike & (own_ids[rows, None] != ids[seen]) if same_label else ~alike

            search, found, score, _ = walk(ids, values, sizes * np.cos(np.maximum(away, 0)), allowed, own[members],
                                           own_sizes[members], owner, low[mine], high[mine], k)
            out.append(np.stack([own_ids[members[owner[search]]], positive[mine[search]], found, score]))
        return pa.table(list(np.concatenate(out, axis=1)), names=names)

    def dealt(df: DataFrame, own: int, name: str, others: int, other: str) -> DataFrame:
        # Both numbers need one type on both sides: Spark deals equal numbers of different types to different tasks.
        return df.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = dealt(vectors, blocks[0], "block", blocks[1], "group").select("block", "group", "id", "label", "vector")
    # Both sides may come from one table; new columns keep Spark from taking them for each other's.
    right = dealt(wanted, blocks[1], "group", blocks[0], "block") \
        .select(*(F.col(c).alias(c) for c in ("block", "group", "id", "label", "vector", "searches")))
    return left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(meet, FOUND)


def first_of(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The best ``k`` of what all blocks found, numbered by ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW, high: int = HIGH) -> DataFrame:
    """Hard negatives of every anchor: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A row's score is the inner product of its whole-number components with the anchor's. An anchor's positives are
    the ``positives`` best other rows with its label. For each, the ``negatives`` best rows with another label are
    returned whose scores are ``low`` to ``high`` per cent of the positive's; fewer if there are fewer. Ties go to the
    smaller id. ``is_anchor`` is a condition on ``vectors``.

    Ids and labels are whole numbers. Rows take no part if their id, label or vector is null, or a component is null
    or not finite. Of rows that share an id one takes part. Short vectors end in zeros. Scores must fit in 62 bits.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "hard-negatives")
    vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                   quantised(F.col(vector_col)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")) \
        .dropna().write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    anchors = rows.where("anchor")
    n, n_anchors, width = rows.agg(F.count("*"), F.count_if("anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(1, width)
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    centres = cluster_centres(matrix(sample["vector"], width)) if len(sample) else np.zeros((1, width))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(n * width // BLOCK + 1, min(tasks, n // 1000 + 1)), 4 * n_anchors * width // BLOCK + 1

    any_score = F.array(F.struct(F.lit(0).cast("long").alias("positive_id"), F.lit(-FARTHEST).alias("low"),
                                 F.lit(FARTHEST).alias("high")))
    found = search_blocks(rows, anchors.withColumn("searches", any_score), centres, True, positives, blocks)
    first_of(found, ["anchor_id"], positives).drop("positive_id", "rank") \
        .withColumnsRenamed({"id": "positive_id", "score": "positive_score"}).write.parquet(f"{folder}/positives")
    best = spark.read.parquet(f"{folder}/positives")

    def whole_part(per_cent: int, sign: int) -> Column:
        """Per cent of the positive's score, rounded down, or up with sign -1."""
        share = F.col("positive_score").cast("decimal(38,0)") * (sign * per_cent)
        return F.floor(share / 100).cast("long") * sign

    searches = best.select(F.col("anchor_id").alias("id"), F.struct("positive_id", whole_part(low, -1).alias("low"),
                                                                   whole_part(high, 1).alias("high")).alias("search")) \
        .where("search.low <= search.high").groupBy("id").agg(F.collect_list("search").alias("searches"))
    found = search_blocks(rows, anchors.join(searches, "id"), centres, False, negatives, blocks)
    return first_of(found, ["anchor_id", "positive_id"], negatives).join(best, ["anchor_id", "positive_id"]) \
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"))
