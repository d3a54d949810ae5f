"""Near-duplicate vectors by product quantisation.

The index has coarse lists around centroids; a vector is stored in the nearest
one as one byte for each part of its difference from the centroid. A search
visits the lists whose centroids are most like the query. There it adds up
table entries instead of multiplying vectors, and passes on only what could
reach the wanted cosine, given how far the stored code lies from the true
vector. The exact cosine of those decides.

Equal vectors are indexed once, with their number. Lists are compared block by
block; a block pair returns counts and who hangs together, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diskledger.llm.links import components, hanging_together
from diskledger.sources.catalog import materialize

COSINE = 0.9
PROBES = 12
PARTS = 16
STORED_BLOCK = 256
QUERY_BLOCK = 512


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * x @ centres.T, axis=1)


def _centres(x: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Centres of groups of near vectors (k-means)."""
    centres = x[rng.choice(len(x), min(count, len(x)), replace=False)].copy()
    for _ in range(rounds):
        own = _nearest(x, centres)
        held = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, x)
        centres[held > 0] = total[held > 0] / held[held > 0, None]
    return centres


@dataclass(frozen=True)
class VectorIndex:
    """Centroids of the lists (list, dimension) and code words (part, code, dimension of the part)."""

    lists: np.ndarray
    words: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, lists: int, seed: int = 3) -> VectorIndex:
        """``x``: unit vectors whose dimension is a multiple of PARTS."""
        rng = np.random.default_rng(seed)
        centres = _centres(x, lists, rng)
        rest = (x - centres[_nearest(x, centres)]).reshape(len(x), PARTS, -1)
        words = [_centres(np.ascontiguousarray(rest[:, p]), 256, rng) for p in range(PARTS)]
        return VectorIndex(centres, np.stack(words))

    def probes(self, x: np.ndarray) -> np.ndarray:
        """Lists to search for each vector, the nearest (its own) first."""
        far = (self.lists**2).sum(1) - 2 * x @ self.lists.T
        return np.argsort(far, axis=1, kind="stable")[:, :PROBES].astype(np.int32)

    def encode(self, x: np.ndarray, own: np.ndarray) -> np.ndarray:
        rest = (x - self.lists[own]).reshape(len(x), PARTS, -1)
        return np.stack([_nearest(rest[:, p], self.words[p]) for p in range(PARTS)], axis=1).astype(np.uint8)

    def candidates(self, queries: np.ndarray, x: np.ndarray, codes: np.ndarray, at: int, cosine: float) -> np.ndarray:
        """Which (query, stored vector) pairs may reach ``cosine``; no pair that does is missed.

        The cosine to the coded vector is off by its distance from the true one at most.
        """
        coded = self.lists[at] + self.words[np.arange(PARTS), codes].reshape(len(codes), -1)
        slack = np.linalg.norm(x - coded, axis=1)
        tables = np.einsum("qpd,pcd->pqc", queries.reshape(len(queries), PARTS, -1), self.words)
        near = np.repeat((queries @ self.lists[at])[:, None], len(codes), axis=1)
        for part in range(PARTS):
            near += tables[part][:, codes[:, part]]
        return near + slack >= cosine - 1e-9


def unit_vectors(raw: pd.Series, size: int) -> np.ndarray:
    """Vectors given as lists, in double precision with length 1, filled up with zeros."""
    out = np.zeros((len(raw), size))
    for row, values in zip(out, raw):
        row[: len(values)] = values
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def usable(vector: str = "embedding") -> Column:
    """Whether a vector can have a cosine: not null, without null or non-finite parts, and not zero."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda v: v != 0), F.lit(False))


def vector_links(vectors: DataFrame, cosine: float = COSINE, sample: int = 20_000) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id and embedding. The index is fitted to at most
    ``sample`` vectors, chosen by a hash, and holds all of them. Vectors of
    different lengths, and those that :func:`usable` refuses, have no links.
    Repeated rows count as vectors of their own.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    good = rows.filter(usable())
    nodes = materialize(
        good.groupBy("embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vector_nodes",
    )
    count, longest = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    alone = (F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not count:
        return rows.select("vec_id", *alone)
    size = -(-longest // PARTS) * PARTS
    chosen = nodes.orderBy(F.xxhash64("embedding"), "node").select("embedding").limit(sample).toPandas()["embedding"]
    index = VectorIndex.fit(unit_vectors(chosen, size), lists=int(np.clip(count // STORED_BLOCK, 1, len(chosen) // 16 + 1)))
    held = vectors.sparkSession.sparkContext.broadcast(index)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            x = unit_vectors(part["embedding"], size)
            probes = held.value.probes(x)
            codes = held.value.encode(x, probes[:, 0])
            yield pd.DataFrame(
                {
                    "node": part["node"],
                    "copies": part["copies"],
                    "length": part["embedding"].map(len),
                    "vector": [v.tobytes() for v in x],
                    "codes": [c.tobytes() for c in codes],
                    "probes": list(probes),
                }
            )

    schema = "node long, copies long, length int, vector binary, codes binary, probes array<int>"
    placed = materialize(nodes.select("node", "copies", "embedding").mapInPandas(place, schema), "vector_index")

    # Blocks of a list, by how much is stored there and how many search there. One row per list.
    stored = placed.groupBy(F.col("probes")[0].alias("list")).agg(F.ceil(F.count("*") / STORED_BLOCK).alias("stored_blocks"))
    asked = placed.select(F.explode("probes").alias("list")).groupBy("list").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("query_blocks"))
    blocks = F.broadcast(materialize(stored.join(asked, "list"), "vector_blocks"))
    keys = ["list", "stored_block", "query_block"]

    def one_of(blocks: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(blocks)).alias(blocks[:-1])

    def each_of(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)).alias(blocks[:-1])

    members = placed.withColumn("list", F.col("probes")[0]).join(blocks, "list")
    members = members.select("*", one_of("stored_blocks")).select(*placed.columns, "list", "stored_block", each_of("query_blocks"))
    queries = placed.withColumn("list", F.explode("probes")).join(blocks, "list")
    queries = queries.select("*", one_of("query_blocks")).select(
        *(F.col(c).alias(c) for c in placed.columns if c != "codes"), F.col("list").alias("list"), "query_block", each_of("stored_blocks")
    )

    def compare(key: tuple, queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame({"node": [], "links": [], "reached": []}, dtype="int64")
        if queries.empty or members.empty:
            return found
        q, x = (np.frombuffer(b"".join(part["vector"])).reshape(len(part), -1) for part in (queries, members))
        codes = np.frombuffer(b"".join(members["codes"]), np.uint8).reshape(len(members), -1)
        linked = held.value.candidates(q, x, codes, int(key[0]), cosine)
        a, b = np.nonzero(linked)
        for at in range(0, len(a), 65_536):
            some = slice(at, at + 65_536)
            linked[a[some], b[some]] = np.einsum("nd,nd->n", q[a[some]], x[b[some]]) >= cosine
        ids, others = queries["node"].to_numpy(), members["node"].to_numpy()
        linked &= (ids[:, None] != others) & (queries["length"].to_numpy()[:, None] == members["length"].to_numpy())
        if not linked.any():
            return found
        # A stored vector that does not search the query's own list would miss the link; it is counted for it here.
        home = np.array([p[0] for p in queries["probes"]])
        searched = np.stack(members["probes"].to_numpy())
        unseen = linked & ~(home[:, None, None] == searched).any(axis=2)
        left, right = hanging_together(linked, ids, others)
        links = linked @ members["copies"].to_numpy(), queries["copies"].to_numpy() @ unseen
        found = pd.DataFrame(
            {"node": np.append(ids, others), "links": np.concatenate(links), "reached": np.append(left, right)}
        )
        return found[np.append(linked.any(axis=1), linked.any(axis=0))]

    found = materialize(
        queries.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInPandas(compare, "node long, links long, reached long"),
        "vector_links",
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("reached").alias("b")))
    known = (
        nodes.join(links, "node", "left")
        .join(groups, "node", "left")
        .withColumns({"component": F.coalesce("component", "node"), "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1})
    )
    head = known.groupBy("component").agg(F.min("first").alias("component_id"))
    known = known.join(head, "component").select("embedding", "n_links", "component_id")
    return (
        good.join(known, "embedding")
        .select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
        .unionByName(rows.filter(~usable()).select("vec_id", *alone))
    )


def embedding_links(spark, folder: str) -> DataFrame:
    """Near-duplicate links of all vectors of ``<folder>/embeddings.parquet``."""
    return vector_links(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
