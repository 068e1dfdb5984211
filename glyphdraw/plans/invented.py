"""Invented town names for regions, for whole address tables and straight from archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphdraw.functions.text import counted
from glyphdraw.operators import draws as D
from glyphdraw.operators.chains import new_names
from glyphdraw.operators.grouped_draws import grouped_names
from glyphdraw.operators.ranking import ranked
from glyphdraw.plans.archives import address_load
from glyphdraw.plans.models import name_models
from glyphdraw.plans.statistics import char_distribution
from glyphdraw.session import new_work_dir
from glyphdraw.sources.tables import read_table, replace_table

TOWN = "machi_jp"
SHOWN = ("zipcode", "prefecture_jp", "citymachi_jp", TOWN, "prefecture_en", "citymachi_en", "last_update")
# A town name is common when it has more than this part of all rows, so fewer than 1,000 names are common.
COMMON = 1_000


def generate_names_by_prefecture(spark: SparkSession, data_dir: str, seed: int = D.DEFAULT_SEED) -> DataFrame:
    """A town name for each request, drawn from the stored names of the prefecture that it asks for.

    Prefectures must match exactly.  A request without one draws from all
    rows, and one that matches no stored name gets a null name.
    """
    requests = read_table(spark, data_dir, "prefecture_requests").select("request_id", "prefecture_jp")
    addresses = read_table(spark, data_dir, "address_book").select("prefecture_jp", TOWN)
    # Prefectures get a leading sign, so that none can equal the group of all rows.
    group = F.concat(F.lit("="), "prefecture_jp")
    own = addresses.where("prefecture_jp is not null").select(group.alias("region"), TOWN)
    asked = requests.withColumn("region", F.coalesce(group, F.lit("any")))
    named = grouped_names(asked, own.union(addresses.select(F.lit("any"), TOWN)), "request_id", "region", TOWN, seed)
    return requests.join(named, "request_id", "left")


def town_replacements(addresses: DataFrame, lengths, chars, seed: int = D.DEFAULT_SEED) -> DataFrame:
    """``machi_jp, rows, invented_jp`` for each distinct town name: a name drawn for that text alone."""
    towns = addresses.where(counted(F.col(TOWN))).groupBy(TOWN).agg(F.count(F.lit(1)).alias("rows"))
    return D.generate_names(towns, lengths, chars, [TOWN], seed, "invented_jp")


def replace_towns(addresses: DataFrame, replacements: DataFrame) -> DataFrame:
    """Add ``invented_jp`` to every address row; null and empty names stay as they are.

    Common names are few and are broadcast, so their rows stay where they are;
    the rows of all other names meet their replacements in a shuffle.
    """
    most = F.lit(addresses.count()) / COMMON
    columns = addresses.columns
    common = F.broadcast(replacements.where(F.col("rows") > most).select(TOWN, F.col("invented_jp").alias("_common")))
    marked = addresses.join(common, TOWN, "left")
    rare = marked.where(F.col("_common").isNull() & counted(F.col(TOWN))).drop("_common")
    done = marked.where(F.col("_common").isNotNull() | ~F.coalesce(counted(F.col(TOWN)), F.lit(False)))
    joined = rare.join(replacements.where(F.col("rows") <= most).select(TOWN, "invented_jp"), TOWN)
    return done.select(*columns, F.coalesce("_common", TOWN).alias("invented_jp")).union(joined.select(*columns, "invented_jp"))


def invented_address_book(spark: SparkSession, data_dir: str, seed: int = D.DEFAULT_SEED, output: str | None = None) -> DataFrame:
    """Every stored address with an invented town name, equal for equal names, for use as test data.

    The replacements are stored as the table ``<output>/town_replacements``,
    so that other tables with the same names can be changed alike.
    """
    target = output or new_work_dir(spark, "invented_address_book")
    addresses = read_table(spark, data_dir, "address_book").select(*SHOWN)
    replacements = replace_table(town_replacements(addresses, *name_models(spark, data_dir), seed), f"{target}/town_replacements")
    return replace_towns(addresses, replacements).select(*SHOWN, "invented_jp")


def names_from_archives(spark: SparkSession, data_dir: str, seed: int = D.DEFAULT_SEED, output: str | None = None) -> DataFrame:
    """Load the downloaded archives, count their town names and answer every request line with a new name.

    ``output`` then holds the address table, its quarantines and the character
    distribution (``char_weights``), and serves as a data folder itself.
    Fails when no town name was loaded.
    """
    target = output or new_work_dir(spark, "names_from_archives")
    loaded = address_load(spark, data_dir, output=target)
    if loaded.where(counted(F.col(TOWN))).isEmpty():
        raise ValueError("the archives hold no town name: there is nothing to draw names from")
    char_distribution(spark, target, output=f"{target}/char_weights.parquet")
    lengths, chars = name_models(spark, target)
    lines = read_table(spark, data_dir, "line_requests").select("line_id")
    return D.generate_names(lines, lengths, chars, ["line_id"], seed).select("line_id", "name")


def name_suggestions(spark: SparkSession, data_dir: str, seed: int = D.DEFAULT_SEED) -> DataFrame:
    """A new town name for each request line: it reads like stored ones, is not among them and is given once.

    Each character is drawn by how often it follows the one before it in the
    stored names.  Lines get the new names of one endless series in order.
    Fails when too few new names can be formed.
    """
    towns = read_table(spark, data_dir, "address_book").select(TOWN)
    lines = ranked(read_table(spark, data_dir, "line_requests").select("line_id"), "line_id", "rank")
    # With no request there is nothing to suggest, whatever the table holds.
    wanted = lines.count()
    if not wanted:
        return lines.select("line_id", F.lit(None).cast("string").alias("name"))
    names = ranked(new_names(towns, TOWN, wanted, seed), "position", "rank")
    return lines.join(names, "rank").select("line_id", "name")
