"""Correlated pages of different languages, on a store made up for the test."""

import numpy as np
import pyarrow as pa

from viewstore.operators.together import _directions, pages_moving_together
from viewstore.schema import STORE_SCHEMA


def test_pairs_match_all_correlations(spark):
    draw = np.random.default_rng(5)
    events = draw.poisson(40, size=(8, 60)) * (draw.random((8, 60)) < 0.3)
    pages = {}
    for i in range(240):
        noise = draw.poisson(draw.choice([1, 4, 12]), 60)
        pages[draw.choice(["de", "en", "fr"]), f"p{i}"] = events[i % 8] * draw.integers(1, 5) + noise
    pages["en", "rare"] = np.where(np.arange(60) < 23, events[0] + 1, 0)
    rows = [(lang, name, int(v), 1, "2024", "03", f"{1 + h // 24:02}", f"{h % 24:02}0000")
            for (lang, name), series in pages.items() for h, v in enumerate(series) if v]
    rows += [("xx", "idle", 0, 1, "2024", "03", "09", "000000")]
    share = np.array(list(pages.values())) / sum(pages.values())
    correlation, keys = np.corrcoef(share), list(pages)
    many = {key for key, series in pages.items() if (series > 0).sum() >= 24}
    want = {(*keys[i], *keys[j]): correlation[i, j] for i in range(len(keys)) for j in range(len(keys))
            if keys[i][0] < keys[j][0] and correlation[i, j] >= 0.8 and {keys[i], keys[j]} <= many}
    got = {tuple(r)[:4]: r.correlation for r in pages_moving_together(spark.createDataFrame(rows, STORE_SCHEMA)).collect()}
    assert len(want) > 500 and set(got) <= set(want) and len(got) >= 0.99 * len(want)
    assert all(abs(want[key] - value) < 1e-9 for key, value in got.items())


def test_sketches_tell_unlike_series_apart():
    draw = np.random.default_rng(6)
    first, other = draw.random((2, 60))
    series = [first, 3 * first + 0.1 * draw.random(60), other]
    batch = pa.record_batch({"lang": ["a", "b", "c"], "name": ["x", "x", "x"], "places": [list(range(60))] * 3, "shares": series})
    (built,) = _directions(60)([batch])
    same, like, unlike = (np.array(sketch, np.int64) for sketch in built["sketch"].to_pylist())
    differ = lambda a, b: int(np.bitwise_count((a ^ b).view(np.uint64)).sum())
    assert differ(same, like) < 40 and differ(same, unlike) > 170


def test_no_pages_no_pairs(spark):
    assert pages_moving_together(spark.createDataFrame([], STORE_SCHEMA)).isEmpty()
