"""The nearest neighbours of every point in space, without comparing all pairs.

Space is cut into boxes of about equally many places, by halving a sample of the places again and again.
Within its own box, each place finds a distance that holds enough neighbours.  It then looks into all boxes
that reach into that distance, which are few, and keeps the nearest neighbours found there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skycatalog.session import checkpointed

AXES = ["x", "y", "z"]
BOX_PLACES = 1000
SAMPLE = 1_000_000  # places that decide where to cut; this affects the boxes' sizes, not the result
ROWS = 256  # places compared with a box at a time


@dataclass
class Boxes:
    """A tree of cuts.  Node i sends places below its cut to node low[i] and others to high[i]; a box has low -1."""

    axis: list[int] = field(default_factory=list)
    cut: list[float] = field(default_factory=list)
    low: list[int] = field(default_factory=list)
    high: list[int] = field(default_factory=list)

    @classmethod
    def around(cls, sample: np.ndarray, most: float) -> Boxes:
        """Boxes with at most `most` places of the sample, where its places can be told apart."""
        tree, open_nodes = cls(), [(-1, "low", sample)]
        while open_nodes:
            parent, side, places = open_nodes.pop()
            node = len(tree.axis)
            if parent >= 0:
                getattr(tree, side)[parent] = node
            axis = int(np.argmax(np.ptp(places, axis=0))) if len(places) else 0
            cut = float(np.median(places[:, axis])) if len(places) else 0.0
            below = places[:, axis] < cut
            for values, value in ((tree.axis, axis), (tree.cut, cut), (tree.low, -1), (tree.high, -1)):
                values.append(value)
            if len(places) > most and below.any():
                open_nodes += [(node, "low", places[below]), (node, "high", places[~below])]
        return tree

    def reached(self, places: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each place's number with every box that has space within its radius."""
        axis, cut, low, high = map(np.array, (self.axis, self.cut, self.low, self.high))
        row, node, found = np.arange(len(places)), np.zeros(len(places), int), []
        while len(row):
            done = low[node] < 0
            found.append((row[done], node[done]))
            row, node = row[~done], node[~done]
            at = places[row, axis[node]]
            below, above = at - radius[row] < cut[node], at + radius[row] >= cut[node]
            row, node = np.concatenate([row[below], row[above]]), np.concatenate([low[node[below]], high[node[above]]])
        return tuple(np.concatenate(part) for part in zip(*found))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, None, i] - b[None, :, i]) ** 2 for i in range(3)))


def nearest_neighbours(points: DataFrame, key: str, k: int, box_places: int = BOX_PLACES) -> DataFrame:
    """key, rank, neighbour and distance of the k points nearest to each point, by distance and then by key.

    points has a unique key and finite x, y and z.  Points at one place are neighbours at distance 0.
    """
    spark = points.sparkSession
    # Of the points at one place, only the first k + 1 can ever be among the nearest of any point.
    in_place = F.row_number().over(Window.partitionBy(*AXES).orderBy(key))
    places = checkpointed(points.select(key, *AXES).withColumn("_row", in_place).where(F.col("_row") <= k + 1)
                          .groupBy(*AXES).agg(F.sort_array(F.collect_list(key)).alias("keys")))
    count = places.count()
    share = min(1.0, SAMPLE / max(count, 1))
    drawn = places.where(F.pmod(F.xxhash64(*AXES), F.lit(1 << 20)) < share * (1 << 20)).select(*AXES).toPandas()
    boxes = Boxes.around(drawn[AXES].to_numpy(float), box_places * share)

    def in_boxes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            radius = batch["radius"].to_numpy() if "radius" in batch else np.zeros(len(batch))
            row, box = boxes.reached(batch[AXES].to_numpy(), radius)
            yield batch.iloc[row].assign(box=box)

    def with_radius(box: pd.DataFrame) -> pd.DataFrame:
        at, radius = box[AXES].to_numpy(), np.full(len(box), np.inf)
        if len(box) > k:
            for i in range(0, len(at), ROWS):
                radius[i:i + ROWS] = np.partition(_distances(at[i:i + ROWS], at), k, axis=1)[:, k]
        return box[AXES].assign(radius=radius)

    def search(asking: pd.DataFrame, box: pd.DataFrame) -> pd.DataFrame:
        rows, at, held = [], box[AXES].to_numpy(), box["keys"].to_numpy()
        for i in range(0, len(asking) if len(box) else 0, ROWS):
            part = asking.iloc[i:i + ROWS]
            distance = _distances(part[AXES].to_numpy(), at)
            enough = np.partition(distance, min(k, len(at) - 1), axis=1)[:, min(k, len(at) - 1)]
            for place, near, most in zip(part[AXES].itertuples(index=False), distance, np.minimum(enough, part["radius"])):
                found = sorted((near[j], name) for j in np.flatnonzero(near <= most) for name in held[j])[:k + 1]
                rows += [(*place, float(d), name) for d, name in found]
        return pd.DataFrame(rows, columns=[*AXES, "distance", "neighbour"])

    at = "x double, y double, z double"
    key_type = points.schema[key].dataType.simpleString()
    housed = checkpointed(places.mapInPandas(in_boxes, f"{at}, keys array<{key_type}>, box int"))
    asking = housed.groupBy("box").applyInPandas(with_radius, f"{at}, radius double").mapInPandas(in_boxes, f"{at}, radius double, box int")
    found = asking.groupBy("box").cogroup(housed.groupBy("box")).applyInPandas(search, f"{at}, distance double, neighbour {key_type}")
    best = F.row_number().over(Window.partitionBy(*AXES).orderBy("distance", "neighbour"))
    around = (found.withColumn("_row", best).where(F.col("_row") <= k + 1).groupBy(*AXES)
              .agg(F.array_sort(F.collect_list(F.struct("distance", "neighbour"))).alias("around")))
    others = F.slice(F.filter("around", lambda n: n["neighbour"] != F.col(key)), 1, k)
    return (points.select(key, *AXES).join(around, AXES).select(key, F.posexplode(others).alias("_i", "_n"))
            .select(key, (F.col("_i") + 1).alias("rank"), "_n.neighbour", "_n.distance"))
