"""Connected components of host accounts linked by listing transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from staylake.functions.columns import named
from staylake.operators.components import connected_components
from staylake.operators.joins import lookup_join
from staylake.sources.scratch import materialize


def find_host_components(clean_listings: DataFrame) -> DataFrame:
    """Group hosts into connected components via shared listings, labelled by minimum host id.

    Each host of a listing is linked only to that listing's minimum host id, which gives the same
    components as linking all pairs. The listing is also counted against that minimum host id.
    """
    listing_hosts = materialize(
        clean_listings.select("listing_id", "host_id").dropna().distinct(), "holdings"
    )
    listings = listing_hosts.groupBy("listing_id").agg(
        *named(anchor=F.min("host_id"), hosts=count("*"))
    )
    shared_listings = materialize(
        listings.filter("hosts > 1").drop("hosts"), "shared-listings"
    )
    edges = lookup_join(
        listing_hosts, shared_listings, {"listing_id": col("listing_id")}, ["host_id"]
    )
    labels = connected_components(edges.selectExpr("anchor AS a", "host_id AS b"))

    attributed_listings = listings.selectExpr("anchor AS host_id", "1 AS listings")
    hosts = (
        listing_hosts.selectExpr("host_id", "0 AS listings")
        .unionByName(attributed_listings)
        .groupBy("host_id")
        .agg(F.sum("listings").alias("listings"))
    )
    labelled = lookup_join(hosts, labels, {"node": col("host_id")}, ["host_id"])
    members = materialize(labelled, "hosts")
    aggregates = named(
        smallest=F.min("host_id"), hosts=count("*"), all_listings=F.sum("listings")
    )
    # Most hosts have no edges and therefore no label; each is a singleton component.
    components = materialize(
        members.dropna().groupBy("label").agg(*aggregates), "groups"
    )
    joined = lookup_join(members, components, {"label": col("label")}, ["host_id"])
    return joined.select(
        "host_id",
        *named(
            group_id=coalesce("smallest", "host_id"),
            group_hosts=coalesce("hosts", lit(1)),
            group_listings=coalesce("all_listings", "listings"),
        ),
    )
