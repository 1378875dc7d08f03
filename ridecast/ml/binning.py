"""Feature binning for histogram tree learning.

Each feature gets at most ``max_bins - 1`` thresholds: every distinct value
when there are few, otherwise approximate quantiles. A row's bin is the number
of thresholds strictly below its value, so "bin <= b" is the same test as
"value <= threshold[b]" and a split found on bins is a split on values.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Binning:
    def __init__(self, features: list[str], thresholds: list[list[float]]):
        self.features = list(features)
        self.thresholds = [list(map(float, t)) for t in thresholds]

    @classmethod
    def fit(cls, df: DataFrame, features: list[str], max_bins: int = 64, relative_error: float = 1e-3) -> "Binning":
        """Thresholds per feature from one distinct-count pass and one quantile pass.

        Only bounded summaries reach the driver: at most ``max_bins`` values
        per feature.
        """
        counts = df.agg(*[F.approx_count_distinct(f).alias(f) for f in features]).first()
        low = [f for f in features if counts[f] <= max_bins]
        high = [f for f in features if f not in low]
        thresholds: dict[str, list[float]] = {}
        if low:
            sets = df.agg(*[F.array_sort(F.collect_set(F.col(f).cast("double"))).alias(f) for f in low]).first()
            for f in low:
                values = list(sets[f])
                if len(values) > 2 * max_bins:
                    high.append(f)
                else:
                    thresholds[f] = values[:-1]
        if high:
            probs = [i / max_bins for i in range(1, max_bins)]
            quantiles = df.approxQuantile(high, probs, relative_error)
            for f, q in zip(high, quantiles):
                thresholds[f] = sorted(set(float(v) for v in q))
        return cls(features, [thresholds[f] for f in features])

    def splits(self) -> list[list[float]]:
        out = []
        for t in self.thresholds:
            if t:
                inner = [math.nextafter(v, math.inf) for v in t]
                out.append([-math.inf, *inner, math.inf])
            else:
                out.append([-math.inf, np.finfo(float).max, math.inf])
        return out

    def transform(self, df: DataFrame, output: str = "bins") -> DataFrame:
        """Add ``output``: array of bin indices, one per feature (JVM-side Bucketizer)."""
        tmp = [f"_bin_{i}" for i in range(len(self.features))]
        casted = df.withColumns({f"_x_{i}": F.col(f).cast("double") for i, f in enumerate(self.features)})
        bucketed = Bucketizer(
            splitsArray=self.splits(),
            inputCols=[f"_x_{i}" for i in range(len(self.features))],
            outputCols=tmp,
            handleInvalid="keep",
        ).transform(casted)
        return bucketed.withColumn(output, F.array(*[F.col(c).cast("int") for c in tmp])).drop(
            *tmp, *[f"_x_{i}" for i in range(len(self.features))]
        )

    def to_dict(self) -> dict:
        return {"features": self.features, "thresholds": self.thresholds}

    @classmethod
    def from_dict(cls, d: dict) -> "Binning":
        return cls(d["features"], d["thresholds"])
