"""Hard negatives for contrastive training, found by angles to reference directions.

Every vector stores its angles to a few reference directions.  By the triangle inequality
the angle between two vectors lies between the difference and the sum of their angles to
any reference, so a run of vectors with similar angles has a cosine interval for each
anchor; times the norms it bounds every score of the run.  Only runs whose bounds overlap
the scores an anchor looks for are scored, as one product of whole-number matrices.

Anchors meet all vectors in blocks.  Vectors near the same reference lie in the same
blocks, and a reference that very many vectors are near to is cut into as many as needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir

#: Vectors and anchors that one task compares, and vectors bounded together.
BLOCK_VECTORS, BLOCK_ANCHORS, RUN = 8192, 4096, 256
#: Angles are widened by this much, so that rounding never hides a score.
SLACK = 1e-6


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if column.num_chunks else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each vector to each direction; a zero vector is at a right angle to all."""
    norms = np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(directions, axis=1)
    return np.arccos(np.clip(np.divide(vectors @ directions.T, norms, out=np.zeros_like(norms), where=norms > 0), -1, 1))


def score_bounds(
    angles: np.ndarray, norms: np.ndarray, run_angles: np.ndarray, run_norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of each anchor with any vector of a run."""
    low, high = run_angles.min(axis=0), run_angles.max(axis=0)
    least = np.maximum(np.maximum(angles - high, low - angles), 0).max(axis=1) - SLACK
    most = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1) + SLACK
    top, bottom = np.cos(np.clip(least, 0, np.pi)), np.cos(np.clip(most, 0, np.pi))
    small, large = run_norms.min(), run_norms.max()
    margin = 1 + SLACK * norms * large
    upper = norms * np.where(top > 0, top * large, top * small) + margin
    lower = norms * np.where(bottom > 0, bottom * small, bottom * large) - margin
    return lower, upper


def _first(k: int, score: np.ndarray, ids: np.ndarray, *group: np.ndarray) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, ties to smaller ids, groups in order."""
    order = np.lexsort((ids, -score, *group[::-1]))
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([g[order][1:] != g[order][:-1] for g in group], axis=0)
    starts = np.flatnonzero(new)
    return order[np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order)))) < k]


def _runs(home: np.ndarray, angles: np.ndarray) -> list[np.ndarray]:
    """Rows of a block in runs of similar angles."""
    order = np.lexsort((angles[np.arange(len(home)), home], home))
    return [order[k : k + RUN] for k in range(0, len(order), RUN)]


class _Block:
    """The vectors or anchors of one task."""

    def __init__(self, rows: pa.Table, prefix: str = ""):
        self.ids = rows[f"{prefix}id"].to_numpy()
        self.labels = rows[f"{prefix}label"].to_numpy()
        self.vectors = np.floor(_matrix(rows[f"{prefix}vector"]) * 256)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.angles = _matrix(rows[f"{prefix}angles"])


def _nearest_alike(k: int):
    """For each anchor the best ``k`` other vectors of its label in a block."""

    def compare(asked: pa.Table, given: pa.Table) -> pa.Table:
        none = np.zeros(0, dtype=np.int64)
        row, ids, scores = none, none, np.zeros(0)
        if len(asked) and len(given):
            a, v = _Block(asked, "a_"), _Block(given)
            bar = np.full(len(a.ids), -np.inf)
            runs = _runs(given["home"].to_numpy(), v.angles)
            bounds = [score_bounds(a.angles, a.norms, v.angles[run], v.norms[run])[1] for run in runs]
            # the most promising runs raise the bar for the others
            for place in sorted(range(len(runs)), key=lambda p: -bounds[p].sum()):
                run, open_ = runs[place], np.flatnonzero(bounds[place] >= bar)
                score = a.vectors[open_] @ v.vectors[run].T
                other = (a.labels[open_, None] != v.labels[run]) | (a.ids[open_, None] == v.ids[run])
                score[other] = -np.inf
                least = np.partition(score, len(run) - k, axis=1)[:, len(run) - k] if len(run) > k else np.full(len(open_), -np.inf)
                anchor, vector = np.nonzero((score >= np.maximum(least, bar[open_])[:, None]) & ~other)
                row = np.concatenate([row, open_[anchor]])
                ids = np.concatenate([ids, v.ids[run][vector]])
                scores = np.concatenate([scores, score[anchor, vector]])
                kept = _first(k, scores, ids, row)
                row, ids, scores = row[kept], ids[kept], scores[kept]
                full = np.flatnonzero(np.bincount(row, minlength=len(bar)) == k)
                bar[full] = scores[np.searchsorted(row, full, side="right") - 1]
            row = a.ids[row]
        return pa.table({"anchor_id": row, "positive_id": ids, "positive_score": scores.astype(np.int64)})

    return compare


def _best_below(k: int, percent: int):
    """For each anchor and positive the best ``k`` vectors of other labels that score almost as high."""

    def compare(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = {name: [np.zeros(0, dtype=np.int64)] for name in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")}
        if len(asked) and len(given):
            a, v = _Block(asked, "a_"), _Block(given)
            wanted = asked["a_positives"].combine_chunks()
            count = wanted.value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(a.ids)), count)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            positive = np.zeros((len(a.ids), count.max()), dtype=np.int64)
            high = np.full(positive.shape, -np.inf)
            positive[owner, nth] = wanted.flatten().field("positive_id").to_numpy()
            high[owner, nth] = wanted.flatten().field("positive_score").to_numpy()
            ceiling = high.max(axis=1)
            floor = np.where(high >= 0, high, np.inf).min(axis=1) * percent / 100
            for run in _runs(given["home"].to_numpy(), v.angles):
                lower, upper = score_bounds(a.angles, a.norms, v.angles[run], v.norms[run])
                open_ = np.flatnonzero((upper >= floor) & (lower <= ceiling))
                score = a.vectors[open_] @ v.vectors[run].T
                hits = (score <= ceiling[open_, None]) & (score * 100 >= 100 * floor[open_, None] - 1)
                anchor, vector = np.nonzero(hits & (a.labels[open_, None] != v.labels[run]))
                score, anchor, ids = score[anchor, vector], open_[anchor], v.ids[run][vector]
                for j in range(high.shape[1]):
                    limit = high[anchor, j]
                    fits = np.flatnonzero((score <= limit) & (100 * score >= percent * limit))
                    kept = fits[_first(k, score[fits], ids[fits], anchor[fits])]
                    found["anchor_id"].append(a.ids[anchor[kept]])
                    found["positive_id"].append(positive[anchor[kept], j])
                    found["positive_score"].append(high[anchor[kept], j].astype(np.int64))
                    found["negative_id"].append(ids[kept])
                    found["negative_score"].append(score[kept].astype(np.int64))
        whole = {name: np.concatenate(parts) for name, parts in found.items()}
        kept = _first(k, whole["negative_score"], whole["negative_id"], whole["anchor_id"], whole["positive_id"])
        return pa.table({name: values[kept] for name, values in whole.items()})

    return compare


def _with_angles(rows: DataFrame, directions: dict[int, np.ndarray]) -> DataFrame:
    """Add each vector's angles to the directions of its width, and the direction it is nearest to."""

    def measure(batches):
        for batch in batches:
            width = batch.column("width").to_numpy()
            for size in np.unique(width):
                part = pa.Table.from_batches([batch]).filter(pa.array(width == size))
                angles = angles_to(np.floor(_matrix(part["vector"]) * 256), directions[int(size)])
                flat = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * angles.shape[1], angles.ravel())
                part = part.append_column("angles", flat).append_column("home", pa.array(angles.argmin(axis=1), pa.int32()))
                yield from part.to_batches()

    return rows.mapInArrow(measure, "id long, label long, vector array<double>, width int, angles array<double>, home int")


def mine(
    spark: SparkSession,
    vectors: DataFrame,
    every: int = 100,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    directions: int = 16,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives of every anchor: anchor_id, positive_id, rank, negative_id, both scores.

    Anchors are the rows whose id is divisible by ``every``.  An anchor's positives are the
    ``positives`` other rows of its label with the highest inner product; for each of them
    the negatives are the first ``negatives`` rows of other labels that score no higher than
    the positive and at least ``percent`` of it.  Ties go to smaller ids.  Components count
    as floor(256 * x).

    Rows with a null id, label or vector, an empty vector or a null or non-finite component
    take no part; only vectors of the same length are compared.  Rows that repeat id, label
    and vector count once.  An empty table gives no rows.
    """
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & finite)
        .select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
            F.col(vector_col).cast("array<double>").alias("vector"), F.size(vector_col).alias("width"),
        )
        .distinct()
    )
    # a fixed number of the table's own vectors serve as directions
    luck = Window.partitionBy("width").orderBy(F.xxhash64("id", "vector"))
    samples = rows.withColumn("place", F.row_number().over(luck)).where(F.col("place") <= directions).collect()
    references: dict[int, list] = {}
    for row in samples:
        references.setdefault(row["width"], []).append(np.floor(np.array(row["vector"]) * 256))
    folder = new_work_dir(spark, "hard-negatives")
    _with_angles(rows, {width: np.stack(found) for width, found in references.items()}).write.parquet(f"{folder}/angles")
    rows = spark.read.parquet(f"{folder}/angles")

    homes = rows.groupBy("width", "home").agg((1 + F.floor(F.count("*") / BLOCK_VECTORS)).cast("int").alias("parts"))
    luck = F.xxhash64("id")
    given = rows.join(F.broadcast(homes), ["width", "home"]).withColumn("part", F.pmod(luck, "parts").cast("int")).drop("parts")
    # a place for every block of vectors: few rows, since each stands for thousands of vectors
    blocks = homes.select("width", "home", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    anchors = rows.where(F.col("id") % every == 0)
    asking = 1 + anchors.count() // BLOCK_ANCHORS
    given = given.withColumn("ask", F.explode(F.sequence(F.lit(0), F.lit(asking - 1))))
    key = ["width", "home", "part", "ask"]

    def meet(asked: DataFrame, compare, schema: str) -> DataFrame:
        asked = asked.drop("home").withColumn("ask", F.pmod(luck, F.lit(asking)).cast("int")).join(F.broadcast(blocks), "width")
        asked = asked.select(*(F.col(c).alias(f"a_{c}") for c in asked.columns))
        return asked.groupBy(*(f"a_{c}" for c in key)).cogroup(given.groupBy(*key)).applyInArrow(compare, schema)

    best = Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id")
    alike = meet(anchors, _nearest_alike(positives), "anchor_id long, positive_id long, positive_score long")
    alike = alike.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    alike.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    ).write.parquet(f"{folder}/positives")
    wanted = anchors.join(spark.read.parquet(f"{folder}/positives"), "id")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    near = meet(wanted, _best_below(negatives, percent), schema)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    return near.select(
        "anchor_id", "positive_id", F.row_number().over(best).alias("rank"), "negative_id", "positive_score", "negative_score"
    ).where(F.col("rank") <= negatives)
