"""Cars listed again under a new url after an earlier listing ended.

Two urls are linked when their last snapshots agree on brand, model, year,
city and seller type (trimmed, lower-cased), their mileages differ by at
most ``tolerance`` km and one url's span of sightings ends before the other
begins.  Cars are the connected components of these links.

No pairs are enumerated.  Mileage is cut into bands half the tolerance wide:

* urls in the same or adjacent bands are always close enough, and inside such
  a two-band window the links form one star around the url that ends first
  plus isolated urls, a closed form computed with aggregations;
* urls two bands apart are swept in mileage order per profile and band
  (a grouped pandas step), merging groups through each url, one edge per merge;
* urls further apart never link.

The edges are linear in the urls and give the same components as all links.
Components come from minimum-label propagation, checkpointed each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.numeric import ratio_pct
from pricelens.functions.text import fold
from pricelens.operators.components import connected_components
from pricelens.session import stored

ROWS_PER_SWEEP = 50_000


def url_profiles(cleaned: DataFrame) -> DataFrame:
    """Per url: a number, span of sightings, first and last price, and the profile of its last snapshot.

    Stored, as links and results both read it.  Links carry the number and the profile's
    digest in place of their texts.
    """
    last = F.max_by(
        F.struct(
            fold("brand").alias("brand"),
            fold("model").alias("model"),
            F.col("year"),
            fold("city").alias("city"),
            fold("seller_type").alias("seller_type"),
            F.col("mileage_km"),
        ),
        "parsing_date",
    )
    per_url = cleaned.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.min("parsing_date").alias("first_seen"),
        F.max("parsing_date").alias("last_seen"),
        F.min_by("price_rub", "parsing_date").alias("first_price"),
        F.max_by("price_rub", "parsing_date").alias("last_price"),
        last.alias("_p"),
    )
    profile = F.to_json(F.struct("_p.brand", "_p.model", "_p.year", "_p.city", "_p.seller_type"))
    return stored(
        per_url.select(
            F.monotonically_increasing_id().alias("id"),
            "url",
            "first_seen",
            "last_seen",
            "first_price",
            "last_price",
            F.unhex(F.left(F.sha2(profile, 256), F.lit(32))).alias("profile"),
            F.col("_p.mileage_km").alias("mileage_km"),
        )
    )


def _window_stars(nodes: DataFrame) -> DataFrame:
    """Edges within complete windows: bands k and k + 1 of one profile.

    Any two urls there are within the tolerance, so the window's links form
    one star-shaped component plus isolated urls: ``c`` is the url that ends
    first, every url starting after ``c`` ends links to it, and every other
    url (all of them overlap ``c``'s last day, hence each other) joins when it
    ends before some member of that star starts.
    """
    windows = nodes.select("*", F.explode(F.array(F.col("band"), F.col("band") - 1)).alias("win"))
    window = Window.partitionBy("profile", "win")
    w = windows.withColumn("c", F.min(F.struct("l", "id")).over(window))
    in_star = (F.col("f") > F.col("c.l")) | (F.col("id") == F.col("c.id"))
    w = w.withColumn("reach", F.max(F.when(in_star, F.col("f"))).over(window))
    members = w.where((in_star | (F.col("l") < F.col("reach"))) & (F.col("id") != F.col("c.id")))
    return members.select(F.col("c.id").alias("a"), F.col("id").alias("b"))


_SWEEP_SCHEMA = "a long, b long"


def _two_apart_sweep():
    """The sweep for urls two bands apart, built as a closure.

    Being local, the function travels to the Python workers by value and
    needs nothing from this package there.
    """

    def sweep(urls, miles, firsts, lasts, sides, tol):
        """Edges for one profile's urls two bands apart (band k against k + 2).

        A link needs ``m_b - m_a <= tolerance`` and disjoint spans.  Sweeping in
        mileage order, each url of band k meets the groups formed so far by band
        k + 2 urls within reach; groups are merged through it when one of their
        members starts after it ends (or ends before it starts).  A union-find
        records the merges; each url is emitted once, linked to its local root.
        """
        import heapq

        events = sorted(
            (m + tol if side == 0 else m, 1 if side == 0 else 0, u, f, l)
            for u, m, f, l, side in zip(urls, miles, firsts, lasts, sides)
        )
        parent = {}

        def root(u):
            while parent.setdefault(u, u) != u:
                parent[u] = parent[parent[u]]
                u = parent[u]
            return u

        late, early = [], []  # heaps of groups: (-latest start, member) and (earliest end, member)
        for _, kind, url, f, l in events:
            if kind == 0:
                heapq.heappush(late, (-f, url))
                heapq.heappush(early, (l, url))
                continue
            best = None
            while late and -late[0][0] > l:
                neg, member = heapq.heappop(late)
                parent[root(member)] = root(url)
                best = neg if best is None else min(best, neg)
            if best is not None:
                heapq.heappush(late, (best, url))
            first = None
            while early and early[0][0] < f:
                end, member = heapq.heappop(early)
                parent[root(member)] = root(url)
                first = end if first is None else min(first, end)
            if first is not None:
                heapq.heappush(early, (first, url))
        return [(u, root(u)) for u in list(parent) if root(u) != u]

    def sweep_bucket(pdf):
        """Run the sweep on every (profile, band) group of a hash bucket."""
        import pandas as pd

        pdf = pdf.sort_values(["profile", "grp"], kind="stable")
        keys = list(zip(pdf["profile"], pdf["grp"]))
        cols = [pdf[c].tolist() for c in ("id", "m", "f", "l", "side")]
        tol = int(pdf["tol"].iloc[0]) if len(pdf) else 0
        edges, start = [], 0
        for i in range(1, len(keys) + 1):
            if i == len(keys) or keys[i] != keys[start]:
                edges.extend(sweep(*[c[start:i] for c in cols], tol))
                start = i
        return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")

    return sweep_bucket


def relisting_links(profiles: DataFrame, tolerance: int = 500) -> DataFrame:
    """Edges whose components are exactly the cars: linked urls end up connected.

    Bands are half the tolerance wide.  Urls in the same or adjacent bands are
    always within the tolerance and are handled by closed-form windows; urls
    two bands apart are swept per profile and band; urls further apart never
    link.  The edge count is linear in the urls.
    """
    width = tolerance / 2
    nodes = profiles.select(
        "id",
        "profile",
        F.col("mileage_km").alias("m"),
        F.unix_date("first_seen").alias("f"),
        F.unix_date("last_seen").alias("l"),
        F.floor(F.col("mileage_km") / F.lit(width)).cast("long").alias("band"),
    )
    stars = _window_stars(nodes)
    pairs = nodes.select("*", F.col("band").alias("grp"), F.lit(0).alias("side")).unionByName(
        nodes.select("*", (F.col("band") - 2).alias("grp"), F.lit(1).alias("side"))
    )
    # many small (profile, band) groups per pandas call: as many hash buckets as keep a call small
    buckets = 2 * profiles.count() // ROWS_PER_SWEEP + 2 * int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.select(
        "id", "profile", "m", "f", "l", "grp", "side", F.lit(tolerance).alias("tol")
    ).withColumn("bucket", F.pmod(F.xxhash64("profile", "grp"), F.lit(buckets)))
    swept = pairs.groupBy("bucket").applyInPandas(_two_apart_sweep(), _SWEEP_SCHEMA)
    return stars.unionByName(swept)


def car_members(cleaned: DataFrame, tolerance: int = 500) -> DataFrame:
    """Urls of cars listed more than once: url, car label, span and first/last price."""
    profiles = url_profiles(cleaned)
    comps = connected_components(relisting_links(profiles, tolerance), "a", "b")
    members = comps.join(profiles, comps["node"] == profiles["id"])
    return members.select("url", F.col("component").alias("car"), "first_seen", "last_seen", "first_price", "last_price")


def relisted_cars(cleaned: DataFrame, tolerance: int = 500) -> DataFrame:
    """One row per group of two or more urls judged to be the same car."""
    members = car_members(cleaned, tolerance)
    per = members.groupBy("car").agg(
        F.min(F.struct("first_seen", "url")).alias("_first"),
        F.count(F.lit(1)).alias("n_urls"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return per.where(F.col("n_urls") >= 2).select(
        F.col("_first.url").alias("first_url"), "n_urls", "first_seen", "last_seen"
    )


def relisting_price_change(cleaned: DataFrame, tolerance: int = 500) -> DataFrame:
    """For each relisting of a car, the price at the old url's last sighting and the new url's first.

    Urls of one car are taken in order of first sighting (then url text); a
    window per car holds only that car's urls.
    """
    members = car_members(cleaned, tolerance)
    order = Window.partitionBy("car").orderBy("first_seen", "url")
    paired = (
        members.withColumn("previous_url", F.lag("url").over(order))
        .withColumn("previous_last_seen", F.lag("last_seen").over(order))
        .withColumn("previous_price", F.lag("last_price").over(order))
        .withColumn("first_url", F.first("url").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("previous_url").isNotNull())
    )
    change = F.col("first_price") - F.col("previous_price")
    return paired.select(
        "first_url",
        "previous_url",
        "url",
        "previous_last_seen",
        "first_seen",
        "previous_price",
        "first_price",
        change.cast("decimal(13,2)").alias("change"),
        ratio_pct(change, F.col("previous_price"), 2, 10).alias("change_pct"),
    )
