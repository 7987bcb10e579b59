"""Jobs over the device, recipe and yeast dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fermata.operators.ranks import numbered
from fermata.sources.payloads import flatten_recipes


def batch_context(batches: DataFrame, devices: DataFrame) -> DataFrame:
    """Each batch with lower-cased device ids and its controller's current name."""
    names = devices.select(F.col("device_id").alias("_cid"), F.col("device_name").alias("controller_name"))
    b = batches.select("batch_id", "beer_name", F.lower("pill_device_id").alias("pill_id"),
                       F.lower("temp_controller_device_id").alias("controller_id"), "start_date",
                       "recipe_id")
    return (b.join(names, b.controller_id == names._cid, "left")
            .select("batch_id", "beer_name", "pill_id", "controller_id", "controller_name",
                    "start_date", "recipe_id"))


def yeast_by_name(yeasts: DataFrame) -> DataFrame:
    """One yeast per trimmed lower-case name: the smallest yeast_id (names are not unique)."""
    cols = ["yeast_id", "name", "min_temp_c", "max_temp_c", "attenuation", "min_attenuation",
            "max_attenuation"]
    return (yeasts.groupBy(F.lower(F.trim("name")).alias("_yname"))
            .agg(F.min(F.struct(*cols)).alias("_y"))
            .select("_yname", "_y.*"))


def recipe_context(batches: DataFrame, recipes: DataFrame, yeasts: DataFrame) -> DataFrame:
    """Each batch with its recipe (by id) and the yeast that recipe names (by trimmed name)."""
    r = recipes.select(F.col("recipe_id").alias("_rid"), F.col("name").alias("recipe_name"),
                       "style_name", F.col("og").alias("recipe_og"), F.col("fg").alias("recipe_fg"),
                       F.col("fermentation_temp_c").alias("recipe_fermentation_temp_c"),
                       F.lower(F.trim("yeast_name")).alias("_ykey"))
    y = yeast_by_name(yeasts).select(
        "_yname", F.col("name").alias("yeast_name"), F.col("min_temp_c").alias("yeast_min_temp_c"),
        F.col("max_temp_c").alias("yeast_max_temp_c"), F.col("attenuation").alias("yeast_attenuation"),
        F.col("min_attenuation").alias("yeast_min_attenuation"),
        F.col("max_attenuation").alias("yeast_max_attenuation"))
    j = (batches.select("batch_id", "recipe_id")
         .join(r, F.col("recipe_id") == F.col("_rid"), "left")
         .join(y, F.col("_ykey") == F.col("_yname"), "left"))
    return j.select("batch_id", "recipe_name", "style_name", "recipe_og", "recipe_fg",
                    "recipe_fermentation_temp_c", "yeast_name", "yeast_min_temp_c",
                    "yeast_max_temp_c", "yeast_attenuation", "yeast_min_attenuation",
                    "yeast_max_attenuation")


def device_name_history(feed: DataFrame) -> DataFrame:
    """Validity ranges of each device's name: one row per run of consecutive syncs with one name.

    The window is per device over its distinct (sync time, name) pairs, so its size is the number
    of syncs of one device.
    """
    p = F.col("payload")
    rows = (feed.select(F.lower(F.get_json_object(p, "$.id")).alias("device_id"),
                        F.get_json_object(p, "$.name").alias("device_name"), "synced_at")
            .filter(F.col("device_id").isNotNull() & F.col("device_name").isNotNull())
            .distinct())
    w = Window.partitionBy("device_id").orderBy("synced_at", "device_name")
    starts = rows.withColumn("_prev", F.lag("device_name").over(w)).withColumn(
        "_new", (F.col("_prev").isNull() | (F.col("_prev") != F.col("device_name"))).cast("int"))
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = runs.groupBy("device_id", "_run").agg(F.first("device_name").alias("device_name"),
                                                     F.min("synced_at").alias("valid_from"))
    w2 = Window.partitionBy("device_id").orderBy("_run")
    return grouped.select("device_id", "device_name", "valid_from",
                          F.lead("valid_from").over(w2).alias("valid_to"))


RECIPE_FIELDS = ["name", "style_name", "og", "fg", "yeast_name", "fermentation_temp_c"]


def recipe_version_changes(feed: DataFrame) -> DataFrame:
    """Per recipe and sync, the flattened fields that differ from the previous sync."""
    rows = flatten_recipes(feed)
    w = Window.partitionBy("recipe_id").orderBy("last_synced_at", "raw_data")
    changed = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in RECIPE_FIELDS]
    out = rows.select("recipe_id", F.col("last_synced_at").alias("synced_at"),
                      F.lag("recipe_id").over(w).isNotNull().alias("_has_prev"),
                      F.filter(F.array(*changed), lambda x: x.isNotNull()).alias("changed_fields"))
    return (out.filter(F.col("_has_prev") & (F.size("changed_fields") > 0))
            .select("recipe_id", "synced_at", "changed_fields"))


def list_recipes(recipes: DataFrame) -> DataFrame:
    """The recipe catalogue numbered from 1 by name, then id (plain character order)."""
    return numbered(recipes.select("recipe_id", "name", "style_name", "last_synced_at"), [], ["name", "recipe_id"], "_at").select(
        (F.col("_at") + 1).cast("int").alias("position"), "recipe_id", "name", "style_name", "last_synced_at")


def search_recipes(commands: DataFrame, recipes: DataFrame, k: int = 25) -> DataFrame:
    """Up to ``k`` recipes per search term whose lower-cased name contains the lower-cased term.

    The substring test becomes an equi-join: each recipe name is indexed by all of its
    lower-cased substrings of the terms' lengths, and terms join that index on equality. This avoids
    comparing every term with every recipe.
    """
    terms = (commands.filter(F.col("action") == "recipes")
             .select(F.trim("search").alias("term")).filter(F.length("term") > 0).distinct()
             .withColumn("_needle", F.lower("term")))
    names = recipes.select("recipe_id", "name", F.lower("name").alias("_lname"))
    n = F.length("_lname")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(n, F.lit(1)))).alias("_i")
    known = terms.select(F.collect_set(F.length("_needle"))).scalar()
    with_start = names.filter(n > 0).select("recipe_id", "name", "_lname", known.alias("_known"), starts)
    lengths = F.explode(F.filter("_known", lambda size: size <= F.length("_lname") - F.col("_i") + 1)).alias("_l")
    index = (with_start.select("recipe_id", "name", "_lname", "_i", lengths)
             .select("recipe_id", "name", F.substring("_lname", F.col("_i"), F.col("_l")).alias("_needle"))
             .distinct())
    hits = terms.join(index, "_needle")
    w = Window.partitionBy("term").orderBy("name", "recipe_id")
    return (hits.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("term", "rank", "recipe_id", "name"))


def match_recipe(commands: DataFrame, recipes: DataFrame) -> DataFrame:
    """Catalogue recipe for each start command, matched on trimmed lower-case name."""
    starts = commands.filter(F.col("action") == "start").select("command_id", "recipe")
    by_name = (recipes.groupBy(F.lower(F.trim("name")).alias("_key"))
               .agg(F.min("recipe_id").alias("_rid")))
    j = starts.join(by_name, F.lower(F.trim("recipe")) == F.col("_key"), "left")
    return j.select("command_id", "recipe", F.col("_rid").alias("recipe_id"),
                    F.when(F.col("recipe").isNotNull(), F.col("_rid").isNotNull()).alias("recipe_found"))


def resolve_devices(commands: DataFrame, devices: DataFrame) -> DataFrame:
    """Pill device id named by each command (trimmed, case-sensitive) and its paired controller."""
    pills = (devices.filter(F.col("device_type") == "pill")
             .groupBy(F.trim("device_name").alias("_pname"))
             .agg(F.min(F.struct("device_id", "paired_device_id")).alias("_d")))
    c = commands.filter(F.col("pill").isNotNull()).select("command_id", "pill")
    j = c.join(pills, F.trim("pill") == F.col("_pname"), "left")
    return j.select("command_id", "pill", F.col("_d.device_id").alias("pill_id"),
                    F.col("_d.paired_device_id").alias("controller_id"))
