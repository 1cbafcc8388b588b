"""Near-duplicate embeddings through an inverted multi-index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from cauce.llm.arrow import with_fields
from cauce.llm.components import local_stars, smallest_reachable
from cauce.session import materialize, ship_package

#: Least cosine of linked vectors.
SIMILARITY = 0.98
#: Vectors that the codebooks are fitted on (expected number), and passes over them.
SAMPLE, PASSES = 10_000, 12
#: Vectors that a cell holds on average, and the most of them that one task compares.
CELL, BLOCK = 256, 2048
#: Share of partners at the least cosine that the visited cells hold.
RECALL = 0.98
_MOST_CODES = 256


@dataclass
class MultiIndex:
    """Codebooks for the two halves of a unit vector, and the number of nearest cells of
    their product grid that a search visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int

    def nearest_cells(self, units: np.ndarray, visits: int | None = None) -> np.ndarray:
        """Cells by distance, nearest first: the multi-sequence order of each vector.

        With both codebooks sorted by distance, the pair of ranks (a, b) comes after all
        pairs with smaller ranks, so only pairs with (a + 1) * (b + 1) <= visits can be
        among the first ``visits`` cells."""
        visits = visits or self.visits
        half = self.first.shape[1]
        a, b = _distances(units[:, :half], self.first), _distances(units[:, half:], self.second)
        by_a, by_b = np.argsort(a, axis=1, kind="stable"), np.argsort(b, axis=1, kind="stable")
        i, j = np.array([(i, j) for i in range(min(visits, a.shape[1])) for j in range(min(visits // (i + 1), b.shape[1]))]).T
        total = np.take_along_axis(a, by_a[:, i], 1) + np.take_along_axis(b, by_b[:, j], 1)
        best = np.argsort(total, axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(by_a[:, i] * b.shape[1] + by_b[:, j], best, 1)


def _distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ codes.T + (codes * codes).sum(1)


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    codes = x[rng.choice(len(x), min(size, len(x)), replace=False)]
    for _ in range(PASSES):
        own = _distances(x, codes).argmin(1)
        count = np.bincount(own, minlength=len(codes))
        total = np.zeros_like(codes)
        np.add.at(total, own, x)
        codes = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], codes)
    return codes


def _units(vectors: list, width: int) -> np.ndarray:
    """Unit vectors in double precision, filled up with zeros or cut to ``width``."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        v = np.asarray(v, np.float64)
        row[:min(len(v), width)] = (v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()))[:width]
    return out


def fit_index(vectors: DataFrame, rows: int, similarity: float = SIMILARITY, recall: float = RECALL) -> MultiIndex | None:
    """Fit the codebooks on about SAMPLE of the ``rows`` valid vectors, then find how many
    cells to visit: each sampled vector gets a partner in a random direction at exactly the
    least cosine, and the visits must reach the share ``recall`` of these partners."""
    draw = F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) < min(1.0, SAMPLE / max(rows, 1)) * (1 << 30)
    sample = [r[0] for r in vectors.where(draw).select("embedding").toPandas().itertuples(index=False)]
    if not sample:
        return None
    rng = np.random.default_rng(1)
    units = _units(sample, max(2, max(map(len, sample))))
    half, codes = units.shape[1] // 2, int(np.clip(np.sqrt(rows / CELL), 2, _MOST_CODES))
    index = MultiIndex(_codebook(units[:, :half], codes, rng), _codebook(units[:, half:], codes, rng), 1)
    aside = rng.normal(size=units.shape)
    aside -= (aside * units).sum(1)[:, None] * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
    partners = similarity * units + np.sqrt(1 - similarity**2) * aside
    reached = index.nearest_cells(units, min(64, len(index.first) * len(index.second))) == index.nearest_cells(partners, 1)
    share = reached.any(0).cumsum() if len(units) == 1 else np.cumsum(reached.mean(0))
    index.visits = int(np.searchsorted(share, min(recall, share[-1])) + 1)
    return index


def _compare(similarity: float):
    """Links between the members of a cell and those who visit it, in one block of each."""
    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        width = max(len(r["embedding"]) for r in rows)
        asks, held = [r for r in rows if r["asks"]], [r for r in rows if not r["asks"]]
        out: dict[str, list[int]] = {"node": [], "n": [], "a": [], "b": []}
        if asks and held:
            cell = held[0]["cell"]
            close = _units([r["embedding"] for r in asks], width) @ _units([r["embedding"] for r in held], width).T >= similarity
            ask, hold = (np.array([r["node"] for r in x]) for x in (asks, held))
            close &= ask[:, None] != hold
            # A member that visits the asker's own cell meets it there too: one of both counts.
            home = np.array([r["home"] for r in asks])
            homes, which = np.unique(home, return_inverse=True)
            visited = np.array([np.isin(homes, r["visits"]) for r in held]).T[which]
            guest = (home != cell)[:, None]
            close &= ~(guest & visited & (home[:, None] < cell))
            many, of = np.array([r["copies"] for r in asks]), np.array([r["copies"] for r in held])
            out["node"] = [*ask, *hold]
            out["n"] = [*(close @ of), *((close & guest).T @ many)]
            # Everyone takes the smallest label in reach until none changes.
            label_a, label_h = ask.copy(), hold.copy()
            most = np.iinfo(np.int64).max
            while True:
                new_h = np.minimum(label_h, np.where(close, label_a[:, None], most).min(0))
                new_a = np.minimum(label_a, np.where(close, new_h, most).min(1))
                if (new_a == label_a).all() and (new_h == label_h).all():
                    break
                label_a, label_h = new_a, new_h
            links = local_stars((a, b) for a, b in zip([*ask, *hold], [*label_a, *label_h], strict=True) if a != b)
            out["a"], out["b"] = [a for a, _ in links], [b for _, b in links]
        n = len(out["node"])
        none = [None] * len(out["a"])
        return pa.table({"node": pa.array([*map(int, out["node"]), *none], pa.int64()),
                         "n": pa.array([*map(int, out["n"]), *none], pa.int64()),
                         "a": pa.array([None] * n + list(map(int, out["a"])), pa.int64()),
                         "b": pa.array([None] * n + list(map(int, out["b"])), pa.int64())})
    return compare


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``similarity``.

    Takes rows of (vec_id, embedding, label) and returns for each (vec_id, n_links,
    component_id, kept): the number of other vectors linked directly, the smallest vec_id
    that links lead to, and whether that is its own.

    Equal vectors are compared once, as a class with a number of copies. Every class is
    filed under its cell of the multi-index and searched for in its nearest cells; what
    meets there is compared in double precision. A crowded cell is split into blocks, and
    each pair of blocks is a task. No link is ever below the threshold; partners in cells
    that neither side visits are missed (see ``fit_index``).

    A vector that is null, zero or of length 0, or holds a null, NaN or infinity, or has no
    label, links with nothing, and vectors of different lengths do not link. Repeated rows
    count as other vectors. Other columns are left out.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select("vec_id", "label", "embedding")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    valid = rows.where(sound & F.col("label").isNotNull())
    classes = materialize(valid.groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
                          .withColumn("node", F.monotonically_increasing_id()))
    total = classes.count()
    shared = spark.sparkContext.broadcast(fit_index(classes, total, similarity, recall))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            cells = index.nearest_cells(_units(batch.column("embedding").to_pylist(), index.first.shape[1] + index.second.shape[1]))
            yield pa.record_batch([*batch.columns, pa.array(cells[:, 0], pa.int32()), pa.array(cells.tolist(), pa.list_(pa.int32()))],
                                  names=[*batch.schema.names, "home", "visits"])

    schema = with_fields(classes.drop("least").schema, home=IntegerType(), visits=ArrayType(IntegerType()))
    placed = materialize(classes.drop("least").mapInArrow(place, schema))
    # How many blocks of members and of askers a cell needs.
    group = ["label", F.size("embedding").alias("width")]
    members = placed.select(*group, F.col("home").alias("cell"), "*")
    askers = placed.select(*group, F.explode("visits").alias("cell"), "*")
    blocks = lambda t, name: t.groupBy("label", "width", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = blocks(members, "held").join(blocks(askers, "asking"), ["label", "width", "cell"])
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["label", "width", "cell", "node", "copies", "home", "visits", "embedding"]
    held = members.join(sizes, ["label", "width", "cell"]).select(*columns, F.lit(False).alias("asks"), own("held").alias("x"), every("asking").alias("y"))
    asking = askers.join(sizes, ["label", "width", "cell"]).select(*columns, F.lit(True).alias("asks"), every("held").alias("x"), own("asking").alias("y"))
    found = materialize(held.unionByName(asking).groupBy("label", "width", "cell", "x", "y")
                        .applyInArrow(_compare(similarity), "node long, n long, a long, b long"))

    counts = found.where("node is not null").groupBy("node").agg(F.sum("n").alias("n"))
    joined = (classes.join(counts, "node", "left").join(smallest_reachable(found.select("a", "b").where("a is not null")), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    told = joined.join(least, "component").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (rows.join(told, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
