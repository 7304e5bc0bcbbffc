"""Accounts that belong to one person, told by what their records share.

Two accounts are linked if they have a record each with the same name and, besides, the same
phone number or device serial. A serial alone links nobody, since strangers can share one. A
person is all accounts that links join, directly or through others.

Accounts aren't paired. Each meets the traits that it shares (name and phone, or name and
serial), so a trait of many accounts costs one row for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.functions.keys import normal_key
from consentlake.session import checkpoint_dir

TRAIT = ["name", "kind", "value"]


def shared_traits(customer: DataFrame) -> DataFrame:
    """Distinct (account, name, kind, value) for traits that several accounts have.

    An account is a trimmed, lower-case email. Missing and empty names, phones and serials
    are no traits; phones count by their digits.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    traits = F.explode(F.array(
        F.struct(F.lit("phone").alias("kind"), digits.alias("value")), F.struct(F.lit("serialnumber").alias("kind"), F.col("serialnumber").alias("value"))
    ))
    rows = customer.select(normal_key(F.col("email")).alias("account"), normal_key(F.col("customername")).alias("name"), traits.alias("trait"))
    rows = rows.select("account", "name", "trait.*").dropna().where("name <> '' and value <> ''").distinct()
    several = rows.groupBy(*TRAIT).agg(F.count("*").alias("accounts")).where("accounts > 1").drop("accounts")
    return rows.join(several, TRAIT)


def persons(traits: DataFrame) -> DataFrame:
    """Each account with shared traits, and the least account of its person: account, person.

    Each round an account takes the least label that its traits have seen, and then that
    label's own label, so labels travel further each time.
    """
    checkpoint_dir(traits.sparkSession)
    labels = traits.select("account", F.col("account").alias("person")).distinct()
    while True:
        seen = traits.join(labels, "account").groupBy(*TRAIT).agg(F.min("person").alias("seen"))
        near = traits.join(seen, TRAIT).groupBy("account").agg(F.min("seen").alias("near"))
        onward = labels.select(F.col("account").alias("near"), F.col("person").alias("far"))
        moved = labels.join(near, "account").join(onward, "near").select("account", F.col("person").alias("old"), F.least("near", "far").alias("person")).checkpoint()
        labels = moved.select("account", "person")
        if moved.where("person <> old").isEmpty():
            return labels


def requested_people(customer: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All accounts of the people who have an account among the requests, and what ties them.

    The first table has account, person, requested and records. The second has a row for each
    account that wasn't requested: the account it is ``tied_to``, the ``kind`` of trait that they
    share besides the name, and its number of ``steps`` from a requested account. So each
    can be followed, link by link, to a request.
    """
    records = customer.groupBy(normal_key(F.col("email")).alias("account")).agg(F.count("*").alias("records")).where("account is not null")
    asked = requests.select(normal_key(F.col("email")).alias("account")).dropna().distinct().withColumn("asked", F.lit(True))
    checkpoint_dir(customer.sparkSession)
    traits = shared_traits(customer).checkpoint()
    known = records.join(persons(traits), "account", "left").join(asked, "account", "left").select(
        "account", F.coalesce("person", "account").alias("person"), F.coalesce("asked", F.lit(False)).alias("requested"), "records"
    )
    people = known.join(known.where("requested").select("person").distinct(), "person", "left_semi").select("account", "person", "requested", "records").checkpoint()

    theirs = traits.join(people.select("account"), "account", "left_semi").checkpoint()
    step, missing = 0, people.where("not requested").select("account")
    ties = people.where("requested").select("account", F.lit(None).cast("string").alias("tied_to"), F.lit(None).cast("string").alias("kind"), F.lit(0).alias("steps"))
    while not missing.isEmpty():
        step += 1
        reached = theirs.join(ties.where(F.col("steps") == step - 1).select("account"), "account").groupBy(*TRAIT).agg(F.min("account").alias("tied_to"))
        found = theirs.join(missing, "account").join(reached, TRAIT).groupBy("account").agg(F.min(F.struct("tied_to", "kind")).alias("tie"))
        ties = ties.union(found.select("account", "tie.tied_to", "tie.kind", F.lit(step))).checkpoint()
        missing = missing.join(ties.select("account"), "account", "left_anti").checkpoint()
    return people, ties.where("steps > 0")
