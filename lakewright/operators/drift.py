"""Schema drift between ingestion specs and source-system column catalogs.

Specs hold one row per ingestion object with an array of field mappings; catalogs hold
one row per source column. Every check is a join of the exploded fields to the catalog on
(env, source table, lower-cased column name), so one job audits every object at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.casts import lenient_cast

# Source-to-warehouse type rules per dialect. ``n`` is the source length (null counts as 0).
# Fixed widths of the CRM API's special string types.
CRM_FIXED_VARCHAR = {
    "reference": 72,
    "phone": 160,
    "email": 400,
    "url": 1000,
    "picklist": 1020,
    "multipicklist": 16396,
}
LONG_TEXT = "long varchar(65000)"


def expected_type(dialect: Column, src_type: Column, length: Column) -> Column:
    """Warehouse type the dialect's rules give a source type, or null when unmapped.

    postgresql: character varying -> varchar(4n); text -> long varchar(65000);
    integer -> bigint; double precision -> float; date, timestamp without time zone ->
    timestamp; boolean -> boolean.
    oracle: NUMBER -> bigint; CHAR, VARCHAR2, NVARCHAR2 -> varchar; DATE and
    TIMESTAMP(0|3|6) WITH LOCAL TIME ZONE -> timestamp.
    crm_api: string -> varchar(4n); id, int -> bigint; double, currency -> float;
    date, datetime -> timestamp; boolean -> boolean; textarea -> long varchar(65000);
    fixed-width varchar for reference, phone, email, url, picklist, multipicklist.
    Types match exactly as written.
    """
    n4 = F.format_string("varchar(%d)", F.coalesce(length, F.lit(0)) * 4)
    pg = (
        F.when(src_type == "character varying", n4)
        .when(src_type == "text", F.lit(LONG_TEXT))
        .when(src_type == "integer", F.lit("bigint"))
        .when(src_type == "double precision", F.lit("float"))
        .when(src_type.isin("date", "timestamp without time zone"), F.lit("timestamp"))
        .when(src_type == "boolean", F.lit("boolean"))
    )
    ora = (
        F.when(src_type == "NUMBER", F.lit("bigint"))
        .when(src_type.isin("CHAR", "VARCHAR2", "NVARCHAR2"), F.lit("varchar"))
        .when(
            src_type.isin(
                "DATE",
                "TIMESTAMP(0) WITH LOCAL TIME ZONE",
                "TIMESTAMP(3) WITH LOCAL TIME ZONE",
                "TIMESTAMP(6) WITH LOCAL TIME ZONE",
            ),
            F.lit("timestamp"),
        )
    )
    crm = (
        F.when(src_type == "string", n4)
        .when(src_type.isin("id", "int"), F.lit("bigint"))
        .when(src_type.isin("double", "currency"), F.lit("float"))
        .when(src_type.isin("date", "datetime"), F.lit("timestamp"))
        .when(src_type == "boolean", F.lit("boolean"))
        .when(src_type == "textarea", F.lit(LONG_TEXT))
    )
    for name, width in CRM_FIXED_VARCHAR.items():
        crm = crm.when(src_type == name, F.lit(f"varchar({width})"))
    return (
        F.when(dialect == "postgresql", pg)
        .when(dialect == "oracle", ora)
        .when(dialect == "crm_api", crm)
    )


def expected_warehouse_types(catalog: DataFrame) -> DataFrame:
    """Every catalog column with its expected warehouse type and whether a rule mapped it."""
    exp = expected_type(F.col("dialect"), F.col("type"), F.col("length"))
    return catalog.select(
        "env", "dialect", "table_name", "field_name", "type", "length",
        exp.alias("expected"), exp.isNotNull().alias("mapped"),
    )


def with_expected_type(catalog: DataFrame) -> DataFrame:
    """Catalog rows (all columns) plus ``expected``."""
    return catalog.withColumn("expected", expected_type(F.col("dialect"), F.col("type"), F.col("length")))


def spec_object_inventory(specs: DataFrame) -> DataFrame:
    return specs.select(
        F.col("ENV").alias("env"),
        F.col("HIVE_TABLE_NAME").alias("table"),
        F.col("DESTINATION_TABLE_NAME").alias("destination"),
        F.col("INGESTION_TYPE").alias("ingestion_type"),
        F.col("PRIORITY").alias("priority"),
        F.col("ENABLED").alias("enabled"),
        F.col("IS_PARTITIONED").alias("partitioned"),
        F.coalesce(F.size("FIELDS"), F.lit(0)).cast("int").alias("fields"),
    ).withColumn("fields", F.when(F.col("fields") < 0, F.lit(0)).otherwise(F.col("fields")))


def source_table(table_query: Column) -> Column:
    """The source table a spec's query reads: the name after ``from``."""
    return F.regexp_extract(table_query, r"(?i)\bfrom\s+([^\s;,)]+)", 1)


def spec_field_inventory(specs: DataFrame, with_source: bool = False) -> DataFrame:
    """One row per configured field: order, names, type, enabled flag and the MISC API name."""
    f = specs.select(
        F.col("ENV").alias("env"),
        F.col("HIVE_TABLE_NAME").alias("table"),
        source_table(F.col("TABLE_QUERY")).alias("source_table"),
        F.explode("FIELDS").alias("f"),
    )
    out = f.select(
        "env",
        "table",
        "source_table",
        F.col("f.COLUMN_ORDER").alias("column_order"),
        F.col("f.HIVE_NAME").alias("hive_name"),
        F.col("f.SOURCE_NAME").alias("source_name"),
        F.col("f.DESTINATION_NAME").alias("destination_name"),
        F.col("f.DATA_TYPE").alias("data_type"),
        F.col("f.INGESTION_TYPE").alias("ingestion_type"),
        (~F.coalesce(F.col("f.IS_NULL"), F.lit(False))).alias("enabled"),
        F.get_json_object(F.col("f.MISC"), "$.API_NAME").alias("api_name"),
    )
    return out if with_source else out.drop("source_table")


def spec_objects(specs: DataFrame) -> DataFrame:
    """(env, table, source_table, source_key) per spec object; source_key is lower-cased."""
    return specs.select(
        F.col("ENV").alias("env"),
        F.col("HIVE_TABLE_NAME").alias("table"),
        source_table(F.col("TABLE_QUERY")).alias("source_table"),
    ).withColumn("source_key", F.lower("source_table"))


def catalog_keys(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("source_key", F.lower("table_name")).withColumn("field_key", F.lower("field_name"))


def missing_source_fields(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Configured source names (and API names, when set) that the source table lacks."""
    fields = spec_field_inventory(specs, with_source=True).withColumn("source_key", F.lower("source_table"))
    checks = fields.select(
        "env", "table", "hive_name", "source_key",
        F.explode(
            F.array(
                F.struct(F.lit("source_name").alias("checked"), F.col("source_name").alias("value")),
                F.struct(F.lit("api_name").alias("checked"), F.col("api_name").alias("value")),
            )
        ).alias("c"),
    ).select("env", "table", "hive_name", "source_key", "c.checked", "c.value")
    checks = checks.where((F.col("checked") == "source_name") | F.col("value").isNotNull())
    cat = catalog_keys(catalog).select("env", "source_key", "field_key").distinct()
    absent = checks.join(
        cat,
        (checks["env"] == cat["env"]) & (checks["source_key"] == cat["source_key"]) & (F.lower(checks["value"]) == cat["field_key"]),
        "left_anti",
    )
    return absent.select("env", "table", "hive_name", "checked", "value")


def _fields_with_catalog(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    fields = spec_field_inventory(specs, with_source=True).withColumn("source_key", F.lower("source_table"))
    cat = with_expected_type(catalog).withColumn("source_key", F.lower("table_name")).withColumn(
        "field_key", F.lower("field_name")
    )
    return fields.join(
        cat.select("env", "source_key", "field_key", F.col("type").alias("source_type"), F.col("length").alias("source_length"), "expected"),
        (fields["env"] == cat["env"]) & (fields["source_key"] == cat["source_key"]) & (F.lower(fields["source_name"]) == cat["field_key"]),
        "inner",
    ).drop(cat["env"]).drop(cat["source_key"])


def type_drift(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fields whose configured type differs from the rules' expected type, or whose source
    type is unmapped. Fields absent from the catalog are not drift."""
    joined = _fields_with_catalog(specs, catalog)
    drift = joined.where(F.col("expected").isNull() | ~F.col("data_type").eqNullSafe(F.col("expected")))
    return drift.select(
        "env", "table", "hive_name", F.col("data_type").alias("configured"), "expected", "source_type",
        F.col("source_length").cast("int").alias("source_length"),
    )


def suggest_names(specs: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """For each missing source name, the ``k`` closest field names of its source table.

    Distance is the Levenshtein distance of the lower-cased names, with no threshold;
    ties go to the lower catalog ordinal, then the name. Candidates are the columns of the
    one matched table (an equi-join on env and table), so the work per name is bounded by
    that table's width; ``row_number() <= k`` lets Spark keep only the top rows per task
    before the shuffle.
    """
    from pyspark.sql import Window

    missing = missing_source_fields(specs, catalog).where(F.col("checked") == "source_name")
    objects = spec_objects(specs).select("env", "table", "source_key").distinct()
    missing = missing.join(objects, ["env", "table"], "inner")
    cat = catalog_keys(catalog).select("env", "source_key", "field_name", "field_key", "ordinal")
    pairs = missing.join(cat, ["env", "source_key"], "inner").withColumn(
        "distance", F.levenshtein(F.lower(F.col("value")), F.col("field_key"))
    )
    w = Window.partitionBy("env", "table", "hive_name").orderBy("distance", "ordinal", "field_name")
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "env", "table", "hive_name", F.col("rank").cast("int"), F.col("field_name").alias("suggestion"),
        F.col("distance").cast("int"),
    )


def plan_new_fields(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Source columns not yet configured for an object, planned as new fields.

    hive_name is the lower-cased column name, data_type the expected type (or
    'unmapped'), and column_order continues from the object's highest order in catalog
    ordinal order.
    """
    from pyspark.sql import Window

    objects = spec_objects(specs).select("env", "table", "source_key").distinct()
    fields = spec_field_inventory(specs, with_source=False)
    max_order = fields.groupBy("env", "table").agg(F.max("column_order").alias("max_order"))
    configured = fields.select("env", "table", F.lower("source_name").alias("field_key")).where(
        F.col("field_key").isNotNull()
    ).distinct()
    cat = catalog_keys(with_expected_type(catalog)).select(
        "env", "source_key", "field_name", "field_key", "ordinal", "expected"
    )
    candidates = objects.join(cat, ["env", "source_key"], "inner").join(
        configured, ["env", "table", "field_key"], "left_anti"
    )
    w = Window.partitionBy("env", "table").orderBy("ordinal", "field_name")
    planned = candidates.join(max_order, ["env", "table"], "left").withColumn("rank", F.row_number().over(w))
    return planned.select(
        "env",
        "table",
        F.lower("field_name").alias("hive_name"),
        F.col("field_name").alias("source_name"),
        F.coalesce(F.col("expected"), F.lit("unmapped")).alias("data_type"),
        (F.coalesce(F.col("max_order"), F.lit(0)) + F.col("rank")).cast("int").alias("column_order"),
    )


def catalog_presence(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """(env, table, catalog_found) per spec object."""
    objects = spec_objects(specs)
    tables = catalog_keys(catalog).select("env", "source_key").distinct().withColumn("found", F.lit(True))
    return objects.join(tables, ["env", "source_key"], "left").select(
        "env", "table", F.coalesce(F.col("found"), F.lit(False)).alias("catalog_found")
    )


def schema_drift_summary(specs: DataFrame, catalog: DataFrame, details: dict | None = None) -> DataFrame:
    """Per env and object: catalog_found and counts of missing, drifted and new columns.

    ``details`` may hold already computed ``missing_source_fields``, ``type_drift`` and
    ``plan_new_fields`` frames to count instead of recomputing them.
    """
    base = catalog_presence(specs, catalog)
    details = details or {}
    missing = details["missing_source_fields"] if "missing_source_fields" in details else missing_source_fields(specs, catalog)
    drifted = details["type_drift"] if "type_drift" in details else type_drift(specs, catalog)
    new = details["plan_new_fields"] if "plan_new_fields" in details else plan_new_fields(specs, catalog)

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("env", "table").agg(F.count(F.lit(1)).alias(name))

    out = (
        base.join(counts(missing, "missing"), ["env", "table"], "left")
        .join(counts(drifted, "drifted"), ["env", "table"], "left")
        .join(counts(new, "new_columns"), ["env", "table"], "left")
    )
    return out.select(
        "env", "table", "catalog_found",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("missing", "drifted", "new_columns")],
    )


def field_change_report(requests: DataFrame, specs: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """Per requested (source_table, field, destination, is_formula): presence in the prod
    and lab catalogs and in the prod spec, source and target types, spec order, and name
    suggestions from the prod catalog when the field is not in prod."""
    from pyspark.sql import Window

    req = requests.select(
        "source_table", "field",
        F.lower("source_table").alias("source_key"),
        F.lower("field").alias("field_key"),
        F.coalesce(F.col("is_formula"), F.lit(False)).alias("is_formula"),
    )
    cat = catalog_keys(with_expected_type(catalog))
    # Names that differ only in case are one field; its lowest-ordinal entry describes it.
    prod = (
        cat.where(F.col("env") == "prod")
        .groupBy("source_key", "field_key")
        .agg(F.min_by(F.struct("type", "length", "expected"), F.col("ordinal")).alias("p"))
        .select(
            "source_key", "field_key", F.col("p.type").alias("p_type"), F.col("p.length").alias("p_length"),
            F.col("p.expected").alias("p_expected"),
        )
    )
    lab = cat.where(F.col("env") == "lab").select("source_key", "field_key").distinct().withColumn("in_lab", F.lit(True))
    spec_fields = (
        spec_field_inventory(specs, with_source=True)
        .where(F.col("env") == "prod")
        .select(F.lower("source_table").alias("source_key"), F.lower("source_name").alias("field_key"), "column_order")
        .groupBy("source_key", "field_key")
        .agg(F.min("column_order").alias("column_order"))
        .withColumn("in_spec", F.lit(True))
    )
    joined = (
        req.join(prod.withColumn("_p", F.lit(True)), ["source_key", "field_key"], "left")
        .join(lab, ["source_key", "field_key"], "left")
        .join(spec_fields, ["source_key", "field_key"], "left")
    )
    in_prod = F.coalesce(F.col("_p"), F.lit(False)) & ~F.col("is_formula")
    base = joined.select(
        "source_table", "field", "source_key", "field_key",
        in_prod.alias("in_prod"),
        F.coalesce(F.col("in_lab"), F.lit(False)).alias("in_lab"),
        F.coalesce(F.col("in_spec"), F.lit(False)).alias("in_spec"),
        F.when(~F.col("is_formula"), F.col("p_type")).alias("source_type"),
        F.when(~F.col("is_formula"), F.col("p_length")).cast("int").alias("source_length"),
        F.when(~F.col("is_formula"), F.col("p_expected")).alias("target_type"),
        F.col("column_order").cast("int").alias("column_order"),
    )
    prod_names = cat.where(F.col("env") == "prod").select("source_key", "field_name", F.col("field_key").alias("cand_key"), "ordinal")
    lacking = base.where(~F.col("in_prod")).select("source_table", "field", "source_key", "field_key")
    pairs = lacking.join(prod_names, "source_key", "inner").withColumn(
        "distance", F.levenshtein(F.col("field_key"), F.col("cand_key"))
    )
    w = Window.partitionBy("source_table", "field").orderBy("distance", "ordinal", "field_name")
    top = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    sugg = top.groupBy("source_table", "field").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "field_name"))), lambda x: x["field_name"]).alias("suggestions")
    )
    out = base.join(sugg, ["source_table", "field"], "left")
    return out.select(
        "source_table", "field", "in_prod", "in_lab", "in_spec", "source_type", "source_length", "target_type",
        "column_order",
        F.when(F.col("in_prod"), F.array().cast("array<string>"))
        .otherwise(F.coalesce(F.col("suggestions"), F.array().cast("array<string>")))
        .alias("suggestions"),
    )


def project_by_spec(rows: DataFrame, fields: DataFrame) -> DataFrame:
    """Apply one object's field spec to source rows: rename each source column to its hive
    name, cast it to its spark type, order by column order; a disabled field keeps its
    place as a typed null. ``fields`` is the object's rows of ``spec_field_inventory``
    (a few hundred at most, so it is read to build the projection)."""
    spec = fields.orderBy("column_order", "hive_name").collect()
    have = {c.lower(): c for c in rows.columns}
    exprs = []
    for f in spec:
        target = spark_type(f["data_type"])
        src = have.get((f["source_name"] or "").lower())
        if f["enabled"] and src is not None:
            col = F.col(src)
            value = lenient_cast(col, target) if target in ("bigint", "int", "double") else col.try_cast(target)
            exprs.append(value.alias(f["hive_name"]))
        else:
            exprs.append(F.lit(None).cast(target).alias(f["hive_name"]))
    return rows.select(*exprs)


def project_rows_by_spec(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Source rows of all tables under the specs that read them: (env, table, row_id, fields).

    ``rows`` holds each source row as an array ``cells`` of (name, value). ``fields`` lists,
    in column order, every configured field's hive name, type and value: the text of the
    source value cast to the type, or null where the field is disabled, absent or does not
    cast. A row gives one result per spec object that reads its table, and none if there is
    no such object or it has no fields.
    """
    entry = F.struct("column_order", "hive_name", F.lower("source_name").alias("source"), F.lower(F.trim("data_type")).alias("type"), "enabled")
    objects = (
        spec_field_inventory(specs, with_source=True)
        .groupBy("env", "table", F.lower("source_table").alias("source_key"))
        .agg(F.array_sort(F.collect_list(entry)).alias("spec"))
    )
    joined = rows.withColumn("source_key", F.lower("table_name")).join(objects, ["env", "source_key"])

    def project(field: Column) -> Column:
        cell = F.get(F.filter("cells", lambda c: F.lower(c["name"]) == field["source"]), F.lit(0))["value"]
        value = F.when(field["type"].isin("bigint", "int"), F.when(field["type"] == "int", lenient_cast(cell, "int")).otherwise(lenient_cast(cell, "bigint")).cast("string"))
        value = value.when(field["type"].isin("float", "double"), lenient_cast(cell, "double").cast("string"))
        for name in ("timestamp", "boolean", "date"):
            value = value.when(field["type"] == name, cell.try_cast(name).cast("string"))
        return F.struct(
            field["hive_name"].alias("name"), field["type"].alias("type"), F.when(field["enabled"], value.otherwise(cell)).alias("value")
        )

    return joined.select("env", "table", "row_id", F.transform("spec", project).alias("fields"))


def spark_type(warehouse_type: str | None) -> str:
    """Spark type of a warehouse type name (varchar and long varchar are strings)."""
    t = (warehouse_type or "").strip().lower()
    if t.startswith("varchar") or t.startswith("long varchar") or t == "":
        return "string"
    return {"bigint": "bigint", "int": "int", "float": "double", "double": "double", "timestamp": "timestamp", "boolean": "boolean", "date": "date"}.get(t, "string")



def refresh_spec_fields(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every spec field brought in line with its source, plus fields for new source columns.

    A field follows the catalog column that its source name names, else the one named like
    the field itself: it takes over that column's name and expected type, or is switched off
    if there is neither. Fields that are off, and those of objects whose source table the
    catalog lacks, stay. New columns with a known type are added at the end. Case is ignored
    in names. Columns: env, table, field (as in the spec's FIELDS) and change: kept, changed,
    disabled or added.
    """
    columns = catalog_keys(with_expected_type(catalog)).groupBy("env", "source_key", "field_key")
    columns = columns.agg(F.min_by(F.struct("field_name", "expected"), F.struct("ordinal", "field_name")).alias("column"))
    known = columns.select("env", "source_key").distinct().withColumn("known", F.lit(True))
    fields = specs.select(
        F.col("ENV").alias("env"), F.col("HIVE_TABLE_NAME").alias("table"), F.lower(source_table(F.col("TABLE_QUERY"))).alias("source_key"), F.explode("FIELDS").alias("field")
    )
    for name, by in (("SOURCE_NAME", "by_source"), ("HIVE_NAME", "by_hive")):
        named = columns.select("env", "source_key", F.col("field_key").alias(f"{by}_key"), F.col("column").alias(by))
        fields = fields.withColumn(f"{by}_key", F.lower(f"field.{name}")).join(named, ["env", "source_key", f"{by}_key"], "left")
    fields = fields.join(known, ["env", "source_key"], "left")

    old = F.col("field")
    fixed = F.col("known").isNull() | F.coalesce(old["IS_NULL"], F.lit(False))
    lost = F.col("by_source").isNull() & F.col("by_hive").isNull()
    name = F.when(F.col("by_source").isNull(), F.col("by_hive.field_name")).otherwise(old["SOURCE_NAME"])
    kind = F.coalesce(F.when(F.col("by_source").isNull(), F.col("by_hive.expected")).otherwise(F.col("by_source.expected")), old["DATA_TYPE"])
    same = name.eqNullSafe(old["SOURCE_NAME"]) & kind.eqNullSafe(old["DATA_TYPE"])
    change = F.when(fixed, "kept").when(lost, "disabled").when(same, "kept").otherwise("changed")
    renewed = F.when(fixed, old).when(lost, old.withField("IS_NULL", F.lit(True))).otherwise(old.withField("SOURCE_NAME", name).withField("DATA_TYPE", kind))
    stay = fields.select("env", "table", renewed.alias("field"), change.alias("change"))

    taken = fields.select("env", "table", F.col("by_hive_key").alias("hive_name")).distinct()
    new = plan_new_fields(specs, catalog).where("data_type != 'unmapped'").join(taken, ["env", "table", "hive_name"], "left_anti")
    values = {
        "HIVE_NAME": F.col("hive_name"), "SOURCE_NAME": F.col("source_name"), "DESTINATION_NAME": F.col("hive_name"),
        "DATA_TYPE": F.col("data_type"), "COLUMN_ORDER": F.col("column_order"), "IS_NULL": F.lit(False),
    }
    kinds = specs.schema["FIELDS"].dataType.elementType.fields
    added = F.struct(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in kinds])
    return stay.unionByName(new.select("env", "table", added.alias("field"), F.lit("added").alias("change")))


def with_fields_of(specs: DataFrame, fields: DataFrame) -> DataFrame:
    """``specs`` with their FIELDS replaced by those of ``refresh_spec_fields``, in column order."""
    entry = F.struct(F.col("field.COLUMN_ORDER").alias("at"), F.col("field.HIVE_NAME").alias("name"), "field")
    nested = fields.groupBy(F.col("env").alias("ENV"), F.col("table").alias("HIVE_TABLE_NAME")).agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["field"]).alias("renewed")
    )
    joined = specs.join(nested, ["ENV", "HIVE_TABLE_NAME"], "left").withColumn("FIELDS", F.coalesce("renewed", "FIELDS"))
    return joined.select(*specs.columns)
