"""Stored portal package records: revision upserts and typed views of the JSON bodies.

Bodies are parsed once into Spark's ``VARIANT`` type (``try_parse_json``), which reads the
polymorphic fields (a title that is an object, a JSON-encoded object or plain text; a
publisher that is an object or a JSON string) without a fixed schema, and marks invalid
JSON as NULL so it can be quarantined instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESOURCE = T.StructType([
    T.StructField(name, T.StringType()) for name in
    ("id", "package_id", "url", "download_url", "modified", "format", "license", "rights",
     "media_type", "uri", "issued")
])


def latest_package_revisions(dumps: DataFrame) -> DataFrame:
    """One row per package: its greatest ``revision_at`` (ties: the larger body), exact repeats removed.

    Exact repeats are removed by a shuffle on the whole revision key, so a package with very
    many revisions is spread over many tasks; the per-package pick then aggregates partially
    in each task before its own shuffle, moving one row per package and task.
    """
    distinct = dumps.dropDuplicates(["package_id", "revision_at", "body"])
    order = F.struct("revision_at", F.length("body"), "body")
    best = F.max_by(F.struct("revision_at", "source_id", "body"), order)
    return (distinct.groupBy("package_id")
            .agg(best.alias("best"), F.count(F.lit(1)).cast("int").alias("n_revisions"))
            .select("package_id", "best.revision_at", "best.source_id", "best.body", "n_revisions"))


def parse_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc``: the body as VARIANT, NULL when the text is not a JSON object.

    The document is a generated row, so each body is parsed once; as a plain expression it would
    be copied into every field and filter that reads it.
    """
    def object_only(v: Column) -> Column:
        return F.when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), v)

    return df.withColumn("doc", F.explode(F.transform(F.array(F.try_parse_json(F.col(body))), object_only)))


def field(name: str, doc: str = "doc", type_: str = "string") -> Column:
    """``doc.name`` read as ``type_``; NULL when missing, JSON null or of another shape."""
    return F.try_variant_get(F.col(doc), f"$.{name}", type_)


def text_map(value: Column) -> Column:
    """Multilingual text from a VARIANT holding an object, a JSON-encoded object or plain text.

    Plain text goes under the key 'und'.
    """
    as_map = F.try_variant_get(value, "$", "map<string,string>")
    as_text = F.try_variant_get(value, "$", "string")
    decoded = F.try_variant_get(F.try_parse_json(as_text), "$", "map<string,string>")
    return F.coalesce(as_map, decoded, F.when(as_text.isNotNull(), F.create_map(F.lit("und"), as_text)))


def object_of(value: Column) -> Column:
    """A VARIANT that is an object, or a string holding a JSON object, as an object VARIANT."""
    as_text = F.try_variant_get(value, "$", "string")
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), value).otherwise(F.try_parse_json(as_text))


def render_localized(m: Column, order: tuple[str, ...] = ("de", "fr", "en", "it")) -> Column:
    """First non-empty translation in ``order``."""
    return F.coalesce(*[F.nullif(F.try_element_at(m, F.lit(k)), F.lit("")) for k in order])


def load_portal_records(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records of ``latest_package_revisions``, and the quarantined rows whose body is not a JSON object."""
    latest = parse_bodies(latest)
    quarantine = latest.where(F.col("doc").isNull()).select("package_id", "revision_at", "source_id", "body")
    good = latest.where(F.col("doc").isNotNull())
    pub = object_of(F.variant_get(F.col("doc"), "$.publisher", "variant"))
    pub_name = F.try_variant_get(pub, "$.name", "variant")
    name_text = F.try_variant_get(pub_name, "$", "string")
    name_map = text_map(pub_name)
    publisher_name = F.when(F.try_variant_get(pub_name, "$", "map<string,string>").isNotNull(),
                            render_localized(name_map)).otherwise(name_text)
    records = good.select(
        "package_id", "revision_at", field("name").alias("name"), field("identifier").alias("identifier"),
        field("owner_org").alias("owner_org"), field("state").alias("state"), field("url").alias("url"),
        field("modified").alias("modified"),
        text_map(F.variant_get(F.col("doc"), "$.title", "variant")).alias("title"),
        F.try_variant_get(pub, "$.url", "string").alias("publisher_url"),
        publisher_name.alias("publisher_name"),
        F.coalesce(F.size(field("resources", type_="array<variant>")), F.lit(0)).cast("int").alias("n_resources"),
    )
    return records, quarantine


def stored_packages(dumps: DataFrame, active_only: bool = True) -> DataFrame:
    """Latest revision of every stored package with the fields reconciliation compares.

    Columns: package_id, revision_at, source_id, identifier, guid (the 'guid' extra), name,
    owner_org, state, url, modified, resources array<RESOURCE>, doc (the body as VARIANT).
    """
    return typed_packages(latest_package_revisions(dumps), active_only)


def typed_packages(latest: DataFrame, active_only: bool = True) -> DataFrame:
    """As ``stored_packages``, of packages whose latest revisions are known."""
    latest = parse_bodies(latest).where(F.col("doc").isNotNull())
    extras = field("extras", type_="array<struct<key string, value string>>")
    guid = F.get(F.transform(F.filter(extras, lambda e: e["key"] == "guid"), lambda e: e["value"]), 0)
    out = latest.select(
        "package_id", "revision_at", "source_id", field("identifier").alias("identifier"),
        guid.alias("guid"), field("name").alias("name"), field("owner_org").alias("owner_org"),
        field("state").alias("state"), field("url").alias("url"), field("modified").alias("modified"),
        F.coalesce(F.try_variant_get(F.col("doc"), "$.resources", "array<struct<id string, package_id string, "
                                     "url string, download_url string, modified string, format string, "
                                     "license string, rights string, media_type string, uri string>>"),
                   F.array()).alias("resources"),
        "doc")
    if active_only:
        out = out.where(F.col("state") == "active")
    return out


def package_revision_changes(dumps: DataFrame) -> DataFrame:
    """Each stored revision after a package's first, compared with the one before it.

    ``url_changed``: the 'url' differs ('' equals absent).  ``modified_changed``: the
    'modified' dates differ as instants (local text read as Europe/Zurich).
    ``resources_delta``: new minus old resource count.  Revisions are ordered by time, then
    url, modified, resource count and a hash of the body; the previous revision is found
    without sending all revisions of a package to one task (``sequences.with_previous``).
    """
    from catalogframes.functions.dates import with_instants_differ
    from catalogframes.operators.sequences import with_previous

    rows = parse_bodies(dumps.select("package_id", "revision_at", "body").distinct())
    typed = rows.select("package_id", "revision_at", F.coalesce(field("url"), F.lit("")).alias("url"),
                        field("modified").alias("modified"),
                        F.coalesce(F.size(field("resources", type_="array<variant>")), F.lit(0)).alias("n"),
                        F.sha2(F.col("body"), 256).alias("body_hash"))
    prev = (with_previous(typed, "package_id", ["revision_at", "url", "modified", "n", "body_hash"],
                          ["url", "modified", "n"])
            .where(F.col("prev_n").isNotNull()))
    prev = with_instants_differ(prev, "prev_modified", "modified", "modified_changed")
    return prev.select("package_id", "revision_at", (F.col("url") != F.col("prev_url")).alias("url_changed"),
                       "modified_changed", (F.col("n") - F.col("prev_n")).cast("int").alias("resources_delta"))
