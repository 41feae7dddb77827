"""Fuzzy customer matching: link registrations of probably the same person
despite a spelling difference in the name.

Names are compared in their match form (NFC, white space collapsed, lower
case), within the same country match form and age.  Two names are one edit apart
if they agree once the same position is masked in both (a substitution), or if one
of them with a character removed is the other (an insertion or deletion).

Equal names are one name, which stands for the smallest of its customer_ids.  One edit
leaves two thirds of a name as they are, so different names meet by what is left
without one third; only thirds that meet others are masked and shortened.  Each name is
then linked to the smallest one that has one of these forms in full - a star per form,
never all pairs - and connected components join the links transitively into match groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import specs
from starmart.functions.text import country_match_form, name_match_form
from starmart.operators.graph import connected_components
from starmart.plans.common import fresh_warehouse
from starmart.session import checkpoint_dir
from starmart.sources.tables import Sources
from starmart.sources.warehouse import Warehouse
from starmart.specs import I, L, S, TableSpec


def _parts(name: Column) -> Column:
    """A name without each of its thirds: (length, third, rest) tell who can be one edit
    apart, ``part`` is the third left out.

    A name meets those of its own length, and as the longer one (``whole`` is false)
    those with a character less; its third then has a character more.
    """
    parts = []
    for more in (0, 1):
        n = F.length(name) - more
        for third in range(3):
            start, end = (F.floor(n * i / 3).cast("int") for i in (third, third + 1))
            parts.append(F.struct(
                n.alias("length"), F.lit(third).alias("third"), F.lit(more == 0).alias("whole"),
                F.concat(F.substring(name, F.lit(1), start), F.substring(name, end + more + 1, F.length(name))).alias("rest"),
                F.substring(name, start + 1, end + more - start).alias("part")))
    return F.filter(F.array(*parts), lambda p: p["length"] >= 0)


def _edit_forms(part: Column, whole: Column) -> Column:
    """A part and its masked forms if it is ``whole``, else its shortened forms."""
    n = F.length(part)

    def each_position(middle: str) -> Column:
        forms = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.concat(
            F.substring(part, F.lit(1), i - 1), F.lit(middle), F.substring(part, i + 1, n)))
        return F.when(n > 0, forms).otherwise(F.slice(forms, 1, 0))

    return F.when(whole, F.concat(F.array(part), each_position("\u0001"))).otherwise(each_position(""))


def _near_names(names: DataFrame) -> DataFrame:
    """(src, dst): links between the heads of names one edit apart."""
    parts = names.select("_head", "_country", "_age", F.explode(_parts(F.col("_name"))).alias("_p"))
    # Two hashes of 64 bits stand for what must be equal, so only a third of each name is shuffled.
    same = ["_country", "_age", "_p.length", "_p.third", "_p.rest"]
    parts = parts.select("_head", "_p.whole", "_p.part", F.xxhash64(*same).alias("_h1"), F.xxhash64(*reversed(same)).alias("_h2"))
    met = parts.withColumn("_n", F.count("*").over(Window.partitionBy("_h1", "_h2"))).where("_n > 1")
    forms = met.select("_head", "whole", "_h1", "_h2", F.explode(_edit_forms(F.col("part"), F.col("whole"))).alias("_form"))
    first = F.min(F.when(F.col("whole"), F.col("_head"))).over(Window.partitionBy("_h1", "_h2", "_form"))
    return forms.select(F.col("_head").alias("src"), first.alias("dst")).where("src != dst").distinct()


def match_groups(customers: DataFrame) -> DataFrame:
    checkpoint_dir(customers.sparkSession)
    forms = customers.select(
        "customer_id", name_match_form("name").alias("_name"),
        F.coalesce(country_match_form("country"), F.lit("\u0000")).alias("_country"),
        F.coalesce(F.col("age").cast("string"), F.lit("\u0000")).alias("_age")) \
        .where(F.col("_name").isNotNull() & F.col("customer_id").isNotNull())
    person = ["_country", "_age", "_name"]
    names = forms.groupBy(*person).agg(F.min("customer_id").alias("_head"))
    # As many rows as there are names, whatever the size of the files: never to be broadcast.
    records = forms.join(names.hint("merge"), person).select("customer_id", "_head").checkpoint()
    # An id stored with several names joins them.
    several = records.groupBy("customer_id").agg(F.min("_head").alias("dst"), F.max("_head").alias("_last")).where("dst != _last")
    own = records.join(several.hint("merge"), "customer_id").select(F.col("_head").alias("src"), "dst").where("src != dst")
    components = connected_components(_near_names(names).unionByName(own)).withColumnRenamed("node", "_head")
    groups = records.join(components.hint("merge"), "_head", "left") \
        .select("customer_id", F.coalesce("component", "_head").alias("match_group")).distinct()
    sizes = groups.groupBy("match_group").agg(F.count("*").alias("group_size")).where("group_size > 1")
    return groups.join(sizes.hint("merge"), "match_group").select("customer_id", "match_group", "group_size")


def fuzzy_customer_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records linked into groups that probably describe one person."""
    return match_groups(Sources(spark, source_dir).customers)


CUSTOMER_MASTER = TableSpec(
    "customer_master", specs._schema(("person_id", S), ("records", L), ("name", S), ("country", S), ("age", I), ("bookings", L)), ("person_id",))
RECORD_PERSON = TableSpec("customer_record_person", specs._schema(("record_id", S), ("person_id", S)), ("record_id",))


def customer_records(customers: DataFrame, registrations: DataFrame) -> DataFrame:
    """(customer_id, name, country, age) of registered customers and of people
    registered by phone, whose id is their registration number in plain digits."""
    phoned = registrations.select(F.col("registration_id").cast("string").alias("customer_id"), "name", "country", "age")
    return customers.select("customer_id", "name", "country", "age").unionByName(phoned)


def load_customer_master(wh: Warehouse, customers: DataFrame, registrations: DataFrame, bookings: DataFrame) -> DataFrame:
    """Write which person each record belongs to, and one master row per person.

    A person's id is the smallest of its record ids; name, country and age are the
    first that is not NULL by ascending id.  Bookings are counted per customer
    before they meet the records, so an agency account is one row.  The joins hold a row
    per record, which small files may hide, so none is planned as a broadcast.
    """
    records = customer_records(customers, registrations)
    groups = match_groups(records).select("customer_id", "match_group")
    persons = records.select("customer_id").join(groups.hint("merge"), "customer_id", "left") \
        .select(F.col("customer_id").alias("record_id"), F.coalesce("match_group", "customer_id").alias("person_id"))
    wh.merge(RECORD_PERSON, persons)
    booked = bookings.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.count("*").alias("n"))
    own = customers.select("customer_id").join(booked.hint("merge"), "customer_id")
    person = wh.read(RECORD_PERSON).withColumnRenamed("record_id", "customer_id")
    rows = records.join(person.hint("merge"), "customer_id").join(own.hint("merge"), "customer_id", "left")

    def first(column: str) -> Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("customer_id"))).alias(column)

    wh.merge(CUSTOMER_MASTER, rows.groupBy("person_id").agg(
        F.count("*").alias("records"), first("name"), first("country"), first("age"), F.coalesce(F.sum("n"), F.lit(0)).alias("bookings")))
    return wh.read(CUSTOMER_MASTER)


def customer_master_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """One master record per person, with the bookings of all their accounts."""
    s = Sources(spark, source_dir)
    return load_customer_master(fresh_warehouse(spark, "customer-master"), s.customers, s.customer_registrations, s.bookings)
