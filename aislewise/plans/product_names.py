"""Products listed more than once under differently spelled names.

Names are compared by their letters and digits only. Two such forms match if they are equal or one
letter apart. Instead of comparing names in pairs, every form is looked up by itself and by each
of its variants with one letter left out: forms with a letter exchanged share the variant without
it, and the shorter form of an added letter is itself a variant of the longer one. All forms of one
variant match each other, so linking them to the smallest is enough.

A name has as many variants as letters, so variants are joined by their digests: these stay small
however long the names are, and Spark can tell the true size of a table before it broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.graph import connected_components, join_by_node
from aislewise.sources.stage import checkpointed


def name_form(name: Column | str) -> Column:
    """Letters and digits of a name in lower case; accented letters differ from plain ones."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def _digest(form: Column | str) -> Column:
    """16 bytes that stand for a form."""
    return F.unhex(F.md5(form))


def _one_letter_apart(forms: DataFrame, least: int) -> DataFrame:
    """Links (``form_id``, ``other_id``) that connect all ``forms`` one letter apart."""
    long = forms.where(F.length("form") >= least)
    places = F.explode(F.sequence(F.lit(1), F.length("form")))
    shorter = long.withColumn("place", places).where(F.expr("substr(form, place, 1)").rlike(r"\p{L}")).select(
        "form_id", "place", _digest(F.expr("concat(substr(form, 1, place - 1), substr(form, place + 1))")).alias("digest"))
    exchanged = shorter.groupBy("digest", "place").agg(F.min("form_id").alias("other_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same = shorter.join(exchanged, ["digest", "place"]).select("form_id", "other_id")
    whole = long.select(F.col("form_id").alias("other_id"), "digest")
    return same.unionByName(shorter.join(whole, "digest").select("form_id", "other_id"))


def matched_product_names(products: DataFrame, least: int = 8) -> DataFrame:
    """Each product with the lowest id of its group (``main_product_id``) and the group's size.

    Names match if their forms are equal and not empty, or if both have at least ``least``
    characters and become equal when one letter, never a digit, is added, removed or replaced.
    Chains of matches form a group. A product without a match is a group of its own.
    """
    form = name_form("product_name")
    named = products.select("product_id", "product_name", F.when(form != "", _digest(form)).alias("digest"))
    forms = checkpointed(products.select("product_id", form.alias("form")).where("form != ''").groupBy("form").agg(
        F.min("product_id").alias("form_id")).withColumn("digest", _digest("form")))
    linked = connected_components(_one_letter_apart(forms, least), "form_id", "other_id")
    # forms are known by their lowest product, so a component's smallest node is the main product
    main = forms.select("form_id", "digest").join(linked.withColumnRenamed("node", "form_id"), "form_id", "left").select(
        "digest", F.coalesce("component", "form_id").alias("main"))
    grouped = checkpointed(join_by_node(named, main, "digest", "left").select(
        "product_id", "product_name", F.coalesce("main", "product_id").alias("main_product_id")))
    size = grouped.groupBy("main_product_id").agg(F.count(F.lit(1)).alias("group_size"))
    # a left join, as the side with the names must never be the one that is broadcast
    return join_by_node(grouped.where("main_product_id IS NOT NULL"), size, "main_product_id", "left").select(
        "product_id", "product_name", "main_product_id", "group_size")
