"""RFM personas: log transform, z-scores, k-means, silhouette, profiles and names.

Only model parameters reach the driver: three means and deviations for the
z-scores, k centres per restart, and, for the silhouette, counts of customers
in small cells. Profiles, medians included, are distributed aggregations; the
per-segment frames that follow have at most seven rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import minmax_scaled, numpy_round2
from churnwise.session import shared_dir

RFM = ("recency", "frequency", "monetary_gross")
Z_COLUMNS = ("z_recency", "z_frequency", "z_monetary")
MAX_PERSONAS = 7
BLOCK_POINTS, GROUP_POINTS = 100_000, 32  # customers read at once by k-means, and those of them that it tries to place together
CELL_WIDTH = 1 / 64  # of the silhouette, in standard deviations; shifts the mean by less than 0.00001
BLOCK_WIDTH = 1 / 8  # of cells whose distances from afar are added up together


def log_rfm(features: DataFrame) -> DataFrame:
    """``log1p`` of recency, frequency and gross spend."""
    return features.select("customer_id", *[F.log1p(F.col(c).cast("double")).alias(c) for c in RFM])


def standardize(df: DataFrame, columns, outputs=None, fit_on: DataFrame | None = None) -> DataFrame:
    """Z-scores with the population deviation; a constant column scales to 0.

    The means and deviations come from one aggregate row (of ``fit_on`` if
    given, so a scaler can be fitted on training rows only) and are applied
    as literals.
    """
    columns = list(columns)
    outputs = list(outputs or columns)
    src = fit_on if fit_on is not None else df
    stats = src.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    cols = []
    for i, (c, out) in enumerate(zip(columns, outputs)):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        if mean is None or sd is None or sd == 0 or np.isnan(sd):
            cols.append(F.lit(0.0).alias(out))
        else:
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(out))
    keep = [c for c in df.columns if c not in outputs]
    return df.select(*keep, *cols)


def standardize_rfm(features: DataFrame) -> DataFrame:
    """The clustering input: z-scored ``log1p`` recency, frequency and gross spend."""
    return standardize(log_rfm(features), RFM, Z_COLUMNS).select("customer_id", *Z_COLUMNS)


def _assembled(points: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="features").transform(points)


def along_curve() -> Column:
    """A number that is close for customers whose points are close: the coordinates' bits, interleaved."""
    steps = [F.least(F.greatest(F.floor((F.col(c) + 8) * 16), F.lit(0)), F.lit(255)) for c in Z_COLUMNS]
    bits = [F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), 3 * bit + i) for i, step in enumerate(steps) for bit in range(8)]
    return sum(bits[1:], bits[0])


def packed(points: DataFrame) -> DataFrame:
    """The customers' points in blocks of neighbours, one coordinate after the other, which are cheap to read many times."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([np.concatenate(held, axis=1).tobytes()], pa.binary())], ["block"])

        held = []
        for batch in batches:
            held.append(np.stack([batch[c].to_numpy(zero_copy_only=False) for c in Z_COLUMNS]))
            if sum(part.shape[1] for part in held) >= BLOCK_POINTS:
                yield block()
                held = []
        if held:
            yield block()

    tasks = points.sparkSession.sparkContext.defaultParallelism  # every step of k-means runs so many
    near = points.select(*Z_COLUMNS).repartitionByRange(tasks, along_curve()).sortWithinPartitions(along_curve())
    return near.mapInArrow(pack, "block binary")


class Neighbours:
    """Points in groups of ``GROUP_POINTS`` neighbours, which mostly belong to one centre as a whole."""

    def __init__(self, at: np.ndarray):
        starts = np.arange(0, at.shape[1], GROUP_POINTS)
        self.at = np.vstack([np.ones(at.shape[1]), at])
        self.squares = (at**2).sum(axis=0)
        self.sums = np.add.reduceat(self.at, starts, axis=1)
        self.number = self.sums[0]
        self.mean = self.sums / self.number
        self.mean_squares = (self.mean[1:] ** 2).sum(axis=0)
        gaps = np.abs(at - np.repeat(self.mean[1:], GROUP_POINTS, axis=1)[:, : at.shape[1]])
        self.scatter = np.add.reduceat((gaps**2).sum(axis=0), starts)
        self.reach = np.maximum.reduceat(gaps, starts, axis=1)

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        """Per centre: the number and the sums of the points nearest to it, and their squared distances' sum.

        The difference between the squared distances to two centres is linear, so its value at a
        group's mean and the group's reach show whether all points are nearest to the same centre.
        Other groups are compared point by point.
        """
        factors = np.column_stack([(centres**2).sum(axis=1), -2 * centres])
        gaps = factors @ self.mean  # squared distances less those from the origin
        first = gaps.argmin(axis=0)
        least = gaps[first, np.arange(len(first))]
        apart = 2 * np.abs(centres[:, None] - centres[None])
        ahead = np.zeros(len(first), np.int64)
        for own in range(len(centres)):
            here = np.flatnonzero(first == own)
            ahead[here] = (gaps[:, here] - least[here] > apart[own] @ self.reach[:, here] + 1e-9).sum(axis=0)
        whole = ahead == len(centres) - 1
        member = (first == np.arange(len(centres))[:, None]) & whole
        spread = self.scatter + self.number * np.maximum(least + self.mean_squares, 0)
        sums = np.column_stack([member @ self.sums.T, member @ np.where(whole, spread, 0)])

        single = np.flatnonzero(np.repeat(~whole, GROUP_POINTS)[: self.at.shape[1]])
        at = self.at.take(single, axis=1)
        gaps = factors @ at
        least = gaps.min(axis=0)
        member = gaps == least
        if np.count_nonzero(member) > len(least):  # some have several nearest centres
            member &= member.cumsum(axis=0) == 1
        member = member.astype(float)
        sums[:, :4] += member @ at.T
        sums[:, 4] += member @ np.maximum(least + self.squares.take(single), 0)
        return sums


def moved_centres(blocks: DataFrame, centres: list[np.ndarray]) -> list[tuple[np.ndarray, float]]:
    """For each set of centres, the means of the customers nearest to each centre and their squared distances' sum.

    One pass over the customers serves all sets; each partition returns its sums only. A centre
    without customers stays where it is.
    """
    ends = np.cumsum([len(c) for c in centres])

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((ends[-1], 5))
        for block in (block for batch in batches for block in batch["block"]):
            near = Neighbours(np.frombuffer(block.as_buffer()).reshape(3, -1))
            sums += np.concatenate([near.nearest(own) for own in centres])
        yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()])], ["sums"])

    parts = blocks.mapInArrow(add_up, "sums array<double>").collect()
    totals = np.sum([part["sums"] for part in parts], axis=0).reshape(-1, 5)
    moved = []
    for own, total in zip(centres, np.split(totals, ends[:-1])):
        number = total[:, :1]
        moved.append((np.where(number > 0, total[:, 1:4] / np.maximum(number, 1), own), float(total[:, 4].sum())))
    return moved


def kmeans_fit(
    points: DataFrame, ks: Iterable[int], n_init: int = 10, seed: int = 42, max_iter: int = 300, parallel: int = 8
) -> dict[int, tuple[np.ndarray, float]]:
    """Euclidean k-means with ``n_init`` seeded restarts for each k: the centres and the inertia of the best.

    The restarts of every k move their centres together, in one pass over the customers per step,
    until no centre moves farther than 1e-6.
    """
    points = points.select(*Z_COLUMNS).cache()
    blocks = packed(points).cache()

    def start(run: tuple[int, int]) -> np.ndarray:
        model = KMeans(k=run[0], seed=run[1], maxIter=0, featuresCol="features", predictionCol="segment").fit(_assembled(points))
        return np.array(model.clusterCenters())

    runs = [(k, seed + i) for k in ks for i in range(n_init)]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        centres = dict(zip(runs, pool.map(start, runs)))
    inertia, moving = {}, runs
    for _ in range(max_iter):
        still = []
        for run, (moved, inertia[run]) in zip(moving, moved_centres(blocks, [centres[run] for run in moving])):
            if (((moved - centres[run]) ** 2).sum(axis=1) > 1e-12).any():
                still.append(run)
            centres[run] = moved
        moving = still
        if not moving:
            break
    blocks.unpersist()
    points.unpersist()
    best = {k: min((run for run in runs if run[0] == k), key=lambda run: (inertia[run], run)) for k in ks}
    return {k: (centres[run], inertia[run]) for k, run in best.items()}


def nearest_segment(centres: np.ndarray) -> Column:
    """The number of the centre that is nearest to a customer's point (the lowest, if several are)."""
    gaps = [sum((F.col(c) - float(x)) * (F.col(c) - float(x)) for c, x in zip(Z_COLUMNS, centre)) for centre in centres]
    return F.array_min(F.array(*(F.struct(gap.alias("gap"), F.lit(i).alias("segment")) for i, gap in enumerate(gaps))))["segment"]


def kmeans_segments(points: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42, max_iter: int = 300) -> DataFrame:
    """One row per customer with its segment (0..k-1) and the kept restart's inertia."""
    centres, inertia = kmeans_fit(points, [k], n_init, seed, max_iter)[k]
    return points.select("customer_id", nearest_segment(centres).alias("segment"), F.lit(inertia).alias("inertia"))


def silhouette_cells(points: DataFrame, segmentations: Iterable[str] = ("segment",)) -> DataFrame:
    """Customers of the same segments that share a cell of ``CELL_WIDTH``: their number and mean position."""
    cells = [F.floor(F.col(c) / CELL_WIDTH).alias(f"cell_{c}") for c in Z_COLUMNS]
    return points.groupBy(*(F.col(c).cast("int").alias(c) for c in segmentations), *cells).agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(c) for c in Z_COLUMNS]
    ).select(*segmentations, "customers", *Z_COLUMNS)


class DistanceSums:
    """Sums of the distances from given places to all customers of each segment.

    Cells (columns: segment, customers, position) in the same or an adjoining block of
    ``BLOCK_WIDTH`` are taken one by one. Those of a farther block count together, by their number,
    mean position and scatter: the distances' second-order expansion. A place is thus compared with
    its surroundings and a number of blocks that depends on the spread of the values only.
    Up to ``few`` cells are all taken one by one.
    """

    def __init__(self, segment: np.ndarray, customers: np.ndarray, at: np.ndarray, few: int = 10_000):
        self.reach = 1 if len(at) > few else np.inf  # in blocks
        segments, own = np.unique(segment, return_inverse=True)
        keys = np.column_stack([self.blocks(at), own])
        self.nodes, node, counts = np.unique(keys, axis=0, return_inverse=True, return_counts=True)
        node = node.ravel()
        order = np.argsort(node, kind="stable")
        self.at, self.customers, self.own = at[order], customers[order].astype(float), own[order]
        self.starts = np.concatenate([[0], np.cumsum(counts)])
        self.segments, self.sizes = segments, np.bincount(own, customers, len(segments))

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(node, values * customers, len(self.nodes))

        self.number = total(np.ones(len(at)))
        self.mean = np.column_stack([total(x) / self.number for x in at.T]).reshape(-1, 3)
        gaps = at - self.mean[node]
        scatter = np.array([[total(x * y) for y in gaps.T] for x in gaps.T]).T
        unit = np.eye(3)[None]
        self.spread = np.trace(scatter, axis1=1, axis2=2)
        self.cell_squares, self.node_squares = self.factors(self.at, unit), self.factors(self.mean, unit)
        self.node_scatter = self.factors(self.mean, scatter)
        self.cell_weights = self.members(self.own) * self.customers[:, None]
        self.node_members = self.members(self.nodes[:, 3])
        self.node_weights = self.node_members * self.number[:, None]

    @staticmethod
    def blocks(at: np.ndarray) -> np.ndarray:
        return np.floor(at / BLOCK_WIDTH).astype(np.int64)

    def members(self, segments: np.ndarray) -> np.ndarray:
        """One column per segment, 1.0 where a row belongs to it."""
        return (segments[:, None] == np.arange(len(self.segments))).astype(float)

    @staticmethod
    def terms(gaps: np.ndarray) -> np.ndarray:
        """The terms of a quadratic function of three coordinates."""
        x, y, z = gaps.T
        return np.column_stack([np.ones(len(gaps)), gaps, x * x, y * y, z * z, 2 * x * y, 2 * x * z, 2 * y * z])

    @staticmethod
    def factors(gaps: np.ndarray, form: np.ndarray) -> np.ndarray:
        """For each row ``v`` of ``gaps``, the factors of ``terms`` that give (u - v)' form (u - v)."""
        turned = (form @ gaps[:, :, None])[:, :, 0]
        squares = [np.broadcast_to(form[:, i, j], len(gaps)) for i, j in ((0, 0), (1, 1), (2, 2), (0, 1), (0, 2), (1, 2))]
        return np.vstack([(turned * gaps).sum(axis=1), -2 * turned.T, squares])

    def from_places(self, at: np.ndarray) -> np.ndarray:
        """One row per place and one column per segment."""
        sums = np.empty((len(at), len(self.segments)))
        blocks, block = np.unique(self.blocks(at), axis=0, return_inverse=True)
        order = np.argsort(block.ravel(), kind="stable")
        for place, rows in zip(blocks, np.split(order, np.cumsum(np.bincount(block.ravel()))[:-1])):
            close = (np.abs(self.nodes[:, :3] - place) <= self.reach).all(axis=1)
            near = np.concatenate([np.arange(0), *(np.arange(self.starts[i], self.starts[i + 1]) for i in np.flatnonzero(close))])
            near_squares, near_weights = self.cell_squares[:, near], self.cell_weights[near]
            step = max(1, 500_000 // (len(near) + len(self.nodes)))  # bounds the distances held at a time
            for some in (rows[i : i + step] for i in range(0, len(rows), step)):
                terms = self.terms(at[some])
                squares = terms @ near_squares
                squares[squares < 1e-12] = 0  # rounding errors of equal positions
                sums[some] = np.sqrt(squares, out=squares) @ near_weights
                squares = terms @ self.node_squares
                squares[:, close] = np.inf
                across = self.spread - (terms @ self.node_scatter) / squares
                squares[:, close] = 0
                distances = np.sqrt(squares, out=squares)
                np.divide(across, distances, out=across, where=~close)
                across[:, close] = 0
                sums[some] += distances @ self.node_weights + across @ self.node_members / 2
        return sums


def cell_silhouettes(points: DataFrame, segmentations: list[str]) -> DataFrame:
    """(segmentation, segment, customers, s): the silhouettes of cells of customers in each segmentation, a column of ``points``.

    Every customer counts. Those closer together than a small cell are taken at their common
    mean, and ``DistanceSums`` adds up the distances between cells, so the work grows with the
    spread of the values and not with the square of the number of customers. Recency and frequency
    are whole numbers on a log scale, which keeps the cells, and their broadcast copy, to a few
    million at most. All segmentations share the distances. Null where there is only one segment.
    """
    spark = points.sparkSession
    cells = silhouette_cells(points, segmentations).toArrow().sort_by([(c, "ascending") for c in Z_COLUMNS])
    together, code = np.unique(np.column_stack([cells[c].to_numpy() for c in segmentations]), axis=0, return_inverse=True)
    at = np.column_stack([cells[c].to_numpy() for c in Z_COLUMNS])
    shared = spark.sparkContext.broadcast((DistanceSums(code.ravel(), cells["customers"].to_numpy(), at), together))
    names = ["segmentation", "segment", "customers", "s"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distances, together = shared.value
        for batch in batches:
            all_sums = distances.from_places(np.column_stack([batch[c].to_numpy() for c in Z_COLUMNS]))
            each = np.arange(len(all_sums))
            for name, segment in zip(segmentations, together.T):
                segments = np.unique(segment)
                member = (segment[:, None] == segments).astype(float)
                sums, sizes = all_sums @ member, distances.sizes @ member
                own = np.searchsorted(segments, batch[name].to_numpy())
                within = sums[each, own] / np.maximum(sizes[own] - 1, 1)
                means = sums / sizes
                means[each, own] = np.inf
                nearest = means.min(axis=1)
                larger = np.maximum(within, nearest)
                silhouette = np.zeros(len(own))
                np.divide(nearest - within, larger, out=silhouette, where=(sizes[own] > 1) & (larger > 0))
                scores = pa.array(silhouette) if len(segments) > 1 else pa.nulls(len(own), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(own), pa.string()), batch[name], batch["customers"], scores], names)

    return spark.createDataFrame(cells).mapInArrow(score, "segmentation string, segment int, customers long, s double")


def segment_silhouette(points: DataFrame) -> DataFrame:
    """Mean Euclidean silhouette per segment and overall; null when there is only one segment."""
    total = F.sum(F.col("customers") * F.col("s"))
    per_segment = cell_silhouettes(points, ["segment"]).groupBy("segment").agg(F.sum("customers").alias("customers"), total.alias("total"))
    everyone = Window.partitionBy()
    return per_segment.select(
        "segment",
        "customers",
        (F.col("total") / F.col("customers")).alias("mean_silhouette"),
        (F.sum("total").over(everyone) / F.sum("customers").over(everyone)).alias("overall_silhouette"),
    )


def sampled_silhouette(points: DataFrame, max_rows: int = 5000, seed: int = 42) -> DataFrame:
    """Overall silhouette of at most ``max_rows`` customers, those with the smallest seeded hashes of their ids."""
    order = F.xxhash64(F.lit(seed), F.col("customer_id"))
    sample = points.select("customer_id", "segment", *Z_COLUMNS).orderBy(order, "customer_id").limit(max_rows)
    return segment_silhouette(sample).agg(
        F.coalesce(F.sum("customers"), F.lit(0)).alias("sampled"), F.max("overall_silhouette").alias("silhouette")
    )


def select_k(points: DataFrame, ks=(4, 5, 6, 7), n_init: int = 10, seed: int = 42, max_iter: int = 300):
    """Inertia and silhouette for each k; the chosen k has the best silhouette (smallest k on ties).

    Returns (table, assignments per k).
    """
    spark = points.sparkSession
    fitted = kmeans_fit(points, ks, n_init, seed, max_iter)
    assigned = points.withColumns({f"segment_{k}": nearest_segment(centres) for k, (centres, _) in fitted.items()})
    mean = F.sum(F.col("customers") * F.col("s")) / F.sum("customers")
    found = cell_silhouettes(assigned, [f"segment_{k}" for k in fitted]).groupBy("segmentation").agg(mean.alias("mean"))
    silhouettes = {row["segmentation"]: row["mean"] for row in found.collect()}
    rows = [(int(k), inertia, silhouettes.get(f"segment_{k}")) for k, (_, inertia) in fitted.items()]
    assignments = {k: assigned.select("customer_id", F.col(f"segment_{k}").alias("segment")) for k in fitted}
    best = max(rows, key=lambda r: (r[2] if r[2] is not None else float("-inf"), -r[0]))
    table = spark.createDataFrame(
        [(k, i, s, k == best[0]) for k, i, s in rows], "k int, inertia double, silhouette double, chosen boolean"
    )
    return table, assignments, best[0]


def exact_medians(assigned: DataFrame, group: str, columns) -> DataFrame:
    """Exact interpolated medians of each column per group, without one task per group.

    Each column is first reduced to (group, value) counts, which are
    range-sorted across the cluster; a value's first position in its group is
    the running count within its sort partition plus the group's totals in
    earlier partitions (one small row per partition and group).
    The median averages the values at the two middle positions.
    """
    shared_dir(assigned.sparkSession)
    sizes = assigned.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    result = sizes
    for c in columns:
        counts = assigned.groupBy(group, F.col(c).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_k"))
        tagged = (
            counts.orderBy(group, "_v")
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_local", F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
        totals = tagged.groupBy("_part", group).agg(F.sum("_k").alias("_t"))
        earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        carried = totals.select("_part", group, F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_carry"))
        local = Window.partitionBy("_part", group).orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
        starts = (
            tagged.withColumn("_below", F.coalesce(F.sum("_k").over(local), F.lit(0)))
            .join(carried, ["_part", group])
            .join(sizes, group)
            .withColumn("_start", F.col("_carry") + F.col("_below"))
        )
        lo = F.floor((F.col("_n") - 1) / 2)
        hi = F.floor(F.col("_n") / 2)
        covers_lo = (F.col("_start") <= lo) & (lo < F.col("_start") + F.col("_k"))
        covers_hi = (F.col("_start") <= hi) & (hi < F.col("_start") + F.col("_k"))
        med = starts.filter(covers_lo | covers_hi).groupBy(group).agg(
            ((F.max(F.when(covers_lo, F.col("_v"))) + F.max(F.when(covers_hi, F.col("_v")))) / 2.0).alias(f"{c}_median")
        )
        result = result.join(med, group, "left")
    return result.drop("_n")


def segment_profiles(assigned: DataFrame) -> DataFrame:
    """Per segment: rounded mean and median RFM, churn rate and size (rounding as ``rint(x*100)/100``)."""
    means = assigned.groupBy("segment").agg(
        F.avg("recency").alias("recency_mean"),
        F.avg("frequency").alias("frequency_mean"),
        F.avg("monetary_gross").alias("monetary_mean"),
        F.avg("churned").alias("churn_rate"),
        F.count(F.lit(1)).alias("customer_count"),
    )
    medians = exact_medians(assigned, "segment", ("recency", "frequency", "monetary_gross")).withColumnRenamed(
        "monetary_gross_median", "monetary_median"
    )
    prof = means.join(medians, "segment")
    return prof.select(
        F.col("segment").cast("int").alias("segment"),
        numpy_round2("recency_mean").alias("recency_mean"),
        numpy_round2("recency_median").alias("recency_median"),
        numpy_round2("frequency_mean").alias("frequency_mean"),
        numpy_round2("frequency_median").alias("frequency_median"),
        numpy_round2("monetary_mean").alias("monetary_mean"),
        numpy_round2("monetary_median").alias("monetary_median"),
        numpy_round2("churn_rate").alias("churn_rate"),
        "customer_count",
    )


def approx_segment_medians(assigned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per segment: customers and approximate medians (rank error about 1/accuracy of the segment)."""
    return assigned.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx(F.col("recency").cast("double"), 0.5, accuracy).alias("recency_median"),
        F.percentile_approx(F.col("frequency").cast("double"), 0.5, accuracy).alias("frequency_median"),
        F.percentile_approx(F.col("monetary_gross").cast("double"), 0.5, accuracy).alias("monetary_median"),
    )


def composite_rfm_score(profiles: DataFrame) -> DataFrame:
    """``(1 - mm(recency)) + mm(frequency) + mm(monetary)`` over the profile rows (at most 7)."""
    score = (1.0 - minmax_scaled("recency_mean")) + minmax_scaled("frequency_mean") + minmax_scaled("monetary_mean")
    return profiles.withColumn("composite_score", score)


def playbook_names(playbook: DataFrame | None, defaults) -> DataFrame:
    """The persona playbook (rank, name, recommendation), or the default names."""
    if playbook is None:
        spark_rows = [(i + 1, n, None) for i, n in enumerate(defaults)]
        from pyspark.sql import SparkSession

        return SparkSession.getActiveSession().createDataFrame(
            spark_rows, "persona_rank int, segment_name string, recommendation string"
        )
    return playbook.select("persona_rank", "segment_name", "recommendation")


def name_segments(scored_profiles: DataFrame, playbook: DataFrame) -> DataFrame:
    """Rank segments by composite score (ties: lower id) and name them from the playbook."""
    n_segments = scored_profiles.count()
    if n_segments > MAX_PERSONAS:
        raise ValueError(f"{n_segments} segments exceed the {MAX_PERSONAS} persona names")
    ranked = scored_profiles.withColumn(
        "persona_rank", F.row_number().over(Window.orderBy(F.desc("composite_score"), F.asc("segment"))).cast("int")
    )
    names = playbook.select("persona_rank", "segment_name")
    return ranked.join(names, "persona_rank", "left")


def persona_names(profiles: DataFrame, playbook: DataFrame) -> DataFrame:
    named = name_segments(composite_rfm_score(profiles), playbook)
    return named.select("segment", "composite_score", "persona_rank", "segment_name")


def segment_recommendations(named: DataFrame, playbook: DataFrame) -> DataFrame:
    """The playbook action for each named segment (exact, case-sensitive name match)."""
    recs = playbook.select("segment_name", "recommendation").dropDuplicates(["segment_name"])
    return named.select("segment", "segment_name").join(recs, "segment_name", "left").select(
        "segment", "segment_name", "recommendation"
    )


def profile_table(profiles: DataFrame, playbook: DataFrame) -> DataFrame:
    """Stored profile table: profiles plus composite score, persona name and recommendation."""
    named = name_segments(composite_rfm_score(profiles), playbook)
    recs = playbook.select("segment_name", "recommendation").dropDuplicates(["segment_name"])
    return named.join(recs, "segment_name", "left").select(
        "segment", "recency_mean", "recency_median", "frequency_mean", "frequency_median", "monetary_mean",
        "monetary_median", "churn_rate", "customer_count", "composite_score", "segment_name", "recommendation",
    )


def customer_segments(assigned: DataFrame, names: DataFrame) -> DataFrame:
    """Each customer's segment, persona name and RFM values (names broadcast: at most 7 rows)."""
    return assigned.join(F.broadcast(names.select("segment", "segment_name")), "segment", "left").select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "segment_name", "recency", "frequency",
        "monetary_gross", "churned",
    )


def segment_share(profiles: DataFrame, names: DataFrame) -> DataFrame:
    """Each persona's customers and share of all segmented customers."""
    j = profiles.select("segment", "customer_count").join(names.select("segment", "segment_name"), "segment")
    return j.select(
        "segment_name", "customer_count", (F.col("customer_count") / F.sum("customer_count").over(Window.partitionBy())).alias("share")
    )


def persona_radar(profiles: DataFrame, names: DataFrame) -> DataFrame:
    """Four 0..1 scores per persona (recency inverted so recent is high); 0.5 for a constant column."""
    j = profiles.join(names.select("segment", "segment_name"), "segment")
    scaled = j.select(
        "segment_name",
        (1.0 - minmax_scaled("recency_mean")).alias("recency"),
        minmax_scaled("frequency_mean").alias("frequency"),
        minmax_scaled("monetary_mean").alias("monetary"),
        minmax_scaled("churn_rate").alias("churn_risk"),
    )
    return scaled.unpivot("segment_name", ["recency", "frequency", "monetary", "churn_risk"], "dimension", "value")


def _grouped_int(c):
    """Whole number with comma thousands separators, rounding halves to even."""
    return F.format_number(F.bround(c, 0), 0)


def segment_summary(profiles: DataFrame, names: DataFrame, recs: DataFrame) -> DataFrame:
    """Display table: formatted counts, churn %, recency days, spend in pounds, and the action."""
    j = profiles.join(names.select("segment", "segment_name"), "segment").join(
        recs.select("segment", "recommendation"), "segment", "left"
    )
    return j.select(
        "segment_name",
        F.format_number(F.col("customer_count").cast("double"), 0).alias("customers"),
        F.concat(F.format_number(F.bround(F.col("churn_rate") * 100.0, 1), 1), F.lit("%")).alias("churn_rate"),
        F.concat(F.bround(F.col("recency_mean"), 0).cast("long").cast("string"), F.lit("d")).alias("avg_recency"),
        F.col("frequency_mean").alias("avg_frequency"),
        F.concat(F.lit("£"), _grouped_int(F.col("monetary_mean"))).alias("avg_monetary"),
        "recommendation",
    )
