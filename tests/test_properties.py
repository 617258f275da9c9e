"""Properties over random listings: unique version keys, partition independence,
joins that never multiply films."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st

from kinoscope.operators import catalog, personal
from tests.conftest import rows

LISTING = "listing_id bigint, title string, channel string, topic string, timestamp bigint, duration bigint, url_website string"
SUFFIXES = ["", " (Originalversion mit Untertitel)", " (Originalversion)", " (mit Untertitel)",
            " (Englisch)", " - Spielfilm, 2005", " – Komödie", " (Audiodeskription)"]

listing = st.tuples(st.sampled_from(["Nordlicht", "Ein Harz", "NA", "Über"]), st.sampled_from(SUFFIXES),
                    st.sampled_from(["ZDF", "zdf", "ARD"]), st.integers(0, 5) | st.none())


@settings(max_examples=6, deadline=None)
@given(st.lists(listing, min_size=1, max_size=60), st.integers(1, 7))
def test_best_version_is_unique_and_partition_independent(spark, data, parts):
    records = [(i, t + s, ch, "film", ts, 4000, None) for i, (t, s, ch, ts) in enumerate(data)]
    df = spark.createDataFrame(records + records[:3], LISTING)
    best = catalog.best_version(catalog.with_version(df))
    keys = rows(best, "base_title", "channel")
    assert len(keys) == len(set(keys))
    again = catalog.best_version(catalog.with_version(df.repartition(parts)))
    assert rows(again) == rows(best)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["nordlicht", "NA", "über", "x"]), st.integers(1, 3)), max_size=30))
def test_watchlist_matches_never_multiply_films(spark, wishes):
    films = spark.createDataFrame([("Nordlicht", "Nordlicht (Englisch)", "ZDF"), ("NA", "NA", "ARD"),
                                   ("Über", "Über", "ZDF")], "title string, source_title string, channel string")
    keys = spark.createDataFrame([(u, w) for w, u in wishes] or [(0, "none")], "user_id bigint, title_key string")
    got = rows(personal.watchlist_matches(films, keys), "user_id", "title", "channel")
    assert len(got) == len(set(got))
