"""Parse landed bundle bytes into per-file outcomes and per-entry fields.

Everything here is built-in Spark SQL: the bytes are checked for UTF-8 and a
byte-order mark, parsed once into a Variant, and every per-file decision is
taken with higher-order functions over the file's own ``entry`` array, so
parsing and classification need no shuffle and no Python.

Strictness.  A bundle is readable when its bytes are valid UTF-8 without a
byte-order mark and hold exactly one JSON value whose root is an object.
Bare ``NaN``/``Infinity`` numbers are accepted and a repeated key keeps its
last value (``spark.sql.variant.allowDuplicateKeys``).  Spark's JSON reader
stops after the first complete value, so to reject trailing text the
document is parsed inside a two-element array ``[<document>, <marker>]``:
the parse only yields two elements ending with the marker when nothing but
white space follows the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicalflow.functions.text import clean_text

# String value placed after the document to detect trailing text, and its JSON spelling.
END_MARKER = "\u0000end of bundle document\u0000"
END_MARKER_JSON = '"\\u0000end of bundle document\\u0000"'

# JSON reader options: strict JSON except that NaN and +/-Infinity are numbers.
JSON_OPTIONS = {
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

UTF8_BOM_HEX = "EFBBBF"

# A Variant has a size limit, so the entries of larger documents are read as one Variant each.
ONE_VARIANT_BYTES = 16 << 20

# The resource fields the loader reads; other fields are never extracted.
TYPE_FIELD = "struct<resourceType: variant>"
RESOURCE_FIELDS = ("struct<resourceType: variant, id: variant, gender: variant, "
                   "code: variant, medicationCodeableConcept: variant, onsetDateTime: variant>")

# A regular bundle, whose entries all hold a resource, is read straight into these fields: a Variant of the whole
# document, and of each entry in turn, takes several times as long.  A second element of the array marks the end.
REGULAR_BUNDLE = f"array<struct<entry: array<struct<resource: %s>>, `{END_MARKER}`: string>>"
REGULAR_END_JSON = "{" + END_MARKER_JSON + ": " + END_MARKER_JSON + "}"

PATIENT = "Patient"
CONDITION = "Condition"
MEDICATION_REQUEST = "MedicationRequest"


# Spark does not share repeated sub-expressions inside a lambda, so the
# per-entry work is split into stages where every Variant cast happens once
# per entry and later stages only read struct fields.  Most entries are of
# types that the loader doesn't read: after their type is known, the later
# stages find no resource in them and have nothing to cast.

def _stage_object(x: Column, i: Column) -> Column:
    """Entry element -> the element as an object (NULL if it is not one)."""
    return F.struct(i.cast("int").alias("position"),
                    F.try_variant_get(x, "$", "struct<resource: variant>").alias("obj"))


def _stage_resource(e: Column, fields: str) -> Column:
    """Entry object -> its resource cast to the wanted fields."""
    res_v = e.getField("obj").getField("resource")
    return F.struct(e.getField("position").alias("position"),
                    e.getField("obj").isNull().alias("not_object"),
                    res_v.isNotNull().alias("resource_present"),
                    F.try_variant_get(res_v, "$", fields).alias("res"))


def _typed(position: Column, bad_shape: Column, res: Column) -> Column:
    """An entry with its resource type, if that is a string."""
    rtype_v = res.getField("resourceType")
    return F.struct(position.alias("position"), bad_shape.alias("bad_shape"), _string(rtype_v).alias("resource_type"), res.alias("res"))


def _string(value: Column) -> Column:
    """The text of a Variant that holds a string, else NULL."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))


def _stage_type(e: Column) -> Column:
    """Cast resource -> the entry with its type."""
    res = e.getField("res")
    return _typed(e.getField("position"), e.getField("not_object") | (e.getField("resource_present") & res.isNull()), res)


def _regular_type(e: Column, i: Column) -> Column:
    """Entry of a regular bundle -> the same as ``_stage_type`` gives."""
    return _typed(i.cast("int"), F.lit(False), e.getField("resource"))


def _stage_fields(e: Column) -> Column:
    """Typed entry -> its label holder by type, and the patient fields."""
    rtype, res = e.getField("resource_type"), e.getField("res")
    is_patient, is_condition, is_medication = (rtype == F.lit(t) for t in (PATIENT, CONDITION, MEDICATION_REQUEST))
    id_v, gender_v = res.getField("id"), res.getField("gender")
    holder_v = F.when(is_condition, res.getField("code")).when(is_medication, res.getField("medicationCodeableConcept"))
    gender = (F.when(gender_v.isNull(), F.lit("unknown"))
              .when(~F.is_variant_null(gender_v), F.try_variant_get(gender_v, "$", "string")))
    return F.struct(
        e.getField("position").alias("position"),
        e.getField("bad_shape").alias("bad_shape"),
        rtype.alias("resource_type"),
        F.coalesce(is_patient, F.lit(False)).alias("is_patient"),
        F.when(is_patient & ~F.is_variant_null(id_v), F.try_variant_get(id_v, "$", "string")).alias("patient_id"),
        F.when(is_patient, gender).alias("gender"),
        F.when(is_condition, F.lit("condition")).when(is_medication, F.lit("medication")).alias("kind"),
        F.when(is_condition, F.try_variant_get(res.getField("onsetDateTime"), "$", "string")).alias("onset"),
        holder_v.isNotNull().alias("holder_present"),
        F.try_variant_get(holder_v, "$", "struct<text: variant>").alias("holder"))


def _stage_label(e: Column) -> Column:
    """Read the label, if it is a string."""
    kept = ["position", "bad_shape", "resource_type", "is_patient", "patient_id", "gender", "kind", "onset", "holder_present"]
    holder = e.getField("holder")
    return F.struct(*[e.getField(c).alias(c) for c in kept], holder.isNull().alias("holder_not_object"),
                    holder.getField("text").isNotNull().alias("text_present"), _string(holder.getField("text")).alias("raw_label"))


def _stage_final(e: Column) -> Column:
    """Raw label (strings only) and whether the label holder or its text is malformed."""
    kept = ["position", "bad_shape", "resource_type", "is_patient", "patient_id", "gender", "kind", "onset", "raw_label"]
    label_bad = e.getField("holder_present") & (
        e.getField("holder_not_object") | (e.getField("text_present") & e.getField("raw_label").isNull()))
    return F.struct(*[e.getField(c).alias(c) for c in kept], label_bad.alias("label_bad"))


def _read_documents(landed: DataFrame, content_col: str, one_variant_bytes: int, fields: str) -> DataFrame:
    """Read each row's bytes as a bundle, with the wanted ``fields`` of its entries' resources.

    Replaces the content column by ``_content`` and adds ``readable``, ``has_entry_array``, ``entry_count``, the
    array ``_typed`` with one element per entry, and what a reason for a rejection is taken from.
    """
    content = F.col(content_col)
    text = content.cast("string")
    encoding_ok = F.is_valid_utf8(text) & (F.hex(F.substring(content, 1, 3)) != F.lit(UTF8_BOM_HEX))
    out = (landed
           .withColumn("_encoding_ok", encoding_ok)
           .withColumn("_large", F.length(content) > one_variant_bytes)
           .withColumn("_plain", F.when(F.col("_encoding_ok") & ~F.col("_large"), F.from_json(
               F.concat(F.lit("["), text, F.lit("\n," + REGULAR_END_JSON + "]")), REGULAR_BUNDLE % fields, JSON_OPTIONS)))
           .withColumn("_regular", F.coalesce(
               (F.size("_plain") == 2) & (F.get("_plain", 1)[END_MARKER] == F.lit(END_MARKER))
               & F.forall(F.get("_plain", 0)["entry"], lambda e: e["resource"].isNotNull()), F.lit(False)))
           .withColumn("_wrapped", F.when(F.col("_encoding_ok") & ~F.col("_large") & ~F.col("_regular"), F.from_json(
               F.concat(F.lit("["), text, F.lit("\n," + END_MARKER_JSON + "]")), "variant", JSON_OPTIONS)))
           .withColumnRenamed(content_col, "_content"))
    text, wrapped, large, regular = F.col("_content").cast("string"), F.col("_wrapped"), F.col("_large"), F.col("_regular")
    plain_entries = F.get("_plain", 0)["entry"]
    values = F.when(F.col("_encoding_ok") & large, F.from_json(
        F.concat(F.lit("["), text, F.lit("\n," + END_MARKER_JSON + "]")), "array<string>", JSON_OPTIONS))
    single = F.when(large, (F.size(values) == 2) & (F.get(values, 1) == F.lit(END_MARKER))).otherwise(
        F.col("_encoding_ok")
        & (F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 2)
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARKER)))
    out = (out.withColumn("_single", regular | F.coalesce(single, F.lit(False)))
           .withColumn("_root", F.when(F.col("_single"), F.try_variant_get(wrapped, "$[0]", "struct<entry: variant>")))
           .drop("_wrapped"))
    large_object = large & F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    out = (out.withColumn("readable", regular | (F.col("_single") & (F.col("_root").isNotNull() | large_object)))
           .withColumn("_large_arr", F.when(F.col("readable") & large, F.from_json(
               text, "struct<entry: array<variant>>", JSON_OPTIONS)["entry"])))
    # An entry that is no array is judged as a Variant too, unless it is too large to be an empty one.
    small_entry = F.coalesce(F.length(F.get_json_object(text, "$.entry")) <= ONE_VARIANT_BYTES, F.lit(True))
    large_entry = F.when(F.col("_large_arr").isNull(), F.when(small_entry, F.from_json(
        text, "struct<entry: variant>", JSON_OPTIONS)["entry"]).otherwise(F.parse_json(F.lit("0"))))
    out = (out.withColumn("_entry_v", F.when(F.col("readable"), F.when(large, large_entry).otherwise(F.col("_root.entry"))))
           .withColumn("_entry_schema", F.schema_of_variant(F.col("_entry_v")))
           .withColumn("_arr", F.coalesce(F.col("_large_arr"), F.try_variant_get(F.col("_entry_v"), "$", "array<variant>")))
           .withColumn("_large", F.col("_large_arr").isNotNull())
           .drop("_root", "_large_arr"))
    readable = F.col("readable")
    entry_v = F.col("_entry_v")
    schema = F.col("_entry_schema")
    is_array = regular | F.col("_large") | F.coalesce(schema.startswith("ARRAY"), F.lit(False))
    counts_as_empty = (entry_v.isNull()
                       | ((schema == F.lit("STRING")) & (F.variant_get(entry_v, "$", "string") == F.lit("")))
                       | (schema == F.lit("OBJECT<>")))
    arr = F.col("_arr")
    entry_count = F.when(regular, F.size(plain_entries)).when(readable & is_array, F.size(arr)).when(readable & entry_v.isNull(), F.lit(0))
    out = (out
           .withColumn("has_entry_array", readable & is_array)
           .withColumn("entry_count", entry_count.cast("int"))
           .withColumn("_entry_bad", readable & ~is_array & ~F.coalesce(counts_as_empty, F.lit(False)))
           .withColumn("_s0", F.when(readable & is_array & ~regular, F.transform(arr, _stage_object)))
           .drop("_entry_v", "_entry_schema", "_arr", "_large"))
    return out.withColumn("_typed", F.when(regular, F.transform(plain_entries, _regular_type)).otherwise(
        F.transform(F.transform("_s0", lambda e: _stage_resource(e, fields)), _stage_type))).drop("_s0", "_plain", "_regular")


def _computed_once(out: DataFrame, given: list[str]) -> DataFrame:
    """``out`` with all columns but the ``given`` ones as one generated row.

    Otherwise a filter on the outcome would be moved in front of the columns
    that it uses, with a copy of the parse for each mention of them.
    """
    return out.select(*given, F.inline(F.array(F.struct(*[c for c in out.columns if c not in given]))))


def parse_entry_types(landed: DataFrame, content_col: str = "content") -> DataFrame:
    """Of what ``parse_bundles`` adds, only ``has_entry_array`` and each entry's position and resource type.

    The other fields of the entries are skipped, which takes about half the time.
    """
    types = F.transform("_typed", lambda e: F.struct(e["position"].alias("position"), e["resource_type"].alias("resource_type")))
    given = [c for c in landed.columns if c != content_col]
    out = _read_documents(landed, content_col, ONE_VARIANT_BYTES, TYPE_FIELD)
    return _computed_once(out.select(*given, "has_entry_array", types.alias("entries")), given)


def parse_bundles(landed: DataFrame, content_col: str = "content",
                  one_variant_bytes: int = ONE_VARIANT_BYTES) -> DataFrame:
    """Add the parse outcome of each row's bytes.

    Added columns: ``size_bytes``, ``content_sha256``, ``readable`` (one JSON object), ``entry_count``
    (NULL unless readable with an array or absent ``entry``), ``has_entry_array``,
    ``status`` (ok / no_patient / error), ``reason`` (encoding / syntax / shape /
    label / no_patient, NULL for ok), ``owner_id`` and ``owner_gender`` (first
    Patient), ``patient_count``, ``entries`` (array of per-entry structs) and
    ``rejected_content`` (the bytes, kept only for files that are not ok, so
    a quarantine copy needs no second read; pruned away when unused).  The
    content column itself is dropped.
    """
    content = F.col(content_col)
    hashed = landed.withColumn("size_bytes", F.length(content).cast("long")).withColumn("content_sha256", F.sha2(content, 256))
    out = _read_documents(hashed, content_col, one_variant_bytes, RESOURCE_FIELDS)
    out = out.withColumn("_s2", F.transform("_typed", _stage_fields)).drop("_typed")
    out = out.withColumn("_s3", F.transform("_s2", _stage_label)).drop("_s2")
    out = out.withColumn("entries", F.transform("_s3", _stage_final)).drop("_s3")
    entries = F.col("entries")
    any_bad_entry = F.coalesce(F.exists(entries, lambda e: e["bad_shape"]), F.lit(False))
    has_patient = F.coalesce(F.exists(entries, lambda e: e["is_patient"]), F.lit(False))
    any_bad_label = F.coalesce(F.exists(entries, lambda e: e["label_bad"]), F.lit(False))
    shape_bad = ~F.col("readable") | F.col("_entry_bad") | any_bad_entry
    label_bad = has_patient & any_bad_label
    out = (out
           .withColumn("_shape_bad", shape_bad)
           .withColumn("_label_bad", label_bad)
           .withColumn("_has_patient", has_patient)
           .withColumn("_patients", F.filter(entries, lambda e: e["is_patient"])))
    owner = F.get(F.col("_patients"), 0)
    out = (out
           .withColumn("status", F.when(F.col("_shape_bad") | F.col("_label_bad"), F.lit("error"))
                       .when(~F.col("_has_patient"), F.lit("no_patient")).otherwise(F.lit("ok")))
           .withColumn("reason", F.when(~F.col("_encoding_ok"), F.lit("encoding"))
                       .when(~F.col("_single"), F.lit("syntax"))
                       .when(F.col("_shape_bad"), F.lit("shape"))
                       .when(F.col("_label_bad"), F.lit("label"))
                       .when(~F.col("_has_patient"), F.lit("no_patient")))
           .withColumn("owner_id", owner.getField("patient_id"))
           .withColumn("owner_gender", owner.getField("gender"))
           .withColumn("patient_count", F.when(F.col("_patients").isNotNull(),
                                               F.size("_patients")).otherwise(F.lit(0)))
           .withColumn("rejected_content", F.when(F.col("status") != F.lit("ok"), F.col("_content")))
           .drop("_encoding_ok", "_single", "_entry_bad", "_shape_bad", "_label_bad",
                 "_has_patient", "_patients", "_content"))
    return _computed_once(out, [c for c in landed.columns if c != content_col])


def fact_entries(kind: str) -> Column:
    """Entries of one kind ('condition' or 'medication') that become facts, in order.

    A fact needs a string label whose cleaned form is not empty.
    """
    return F.filter(F.col("entries"), lambda e: (e["kind"] == F.lit(kind))
                    & e["raw_label"].isNotNull()
                    & (clean_text(e["raw_label"]) != F.lit("")))


def with_fact_counts(parsed: DataFrame) -> DataFrame:
    """Add ``conditions_found`` and ``medications_found`` (facts the file yields if ok)."""
    def found(kind):
        # size(NULL) is -1 when ANSI mode is off, so test for NULL explicitly.
        return (F.when(F.col("entries").isNotNull(), F.size(fact_entries(kind)))
                .otherwise(F.lit(0)).cast("long"))

    return (parsed
            .withColumn("conditions_found", found("condition"))
            .withColumn("medications_found", found("medication")))


def with_only_facts(parsed: DataFrame) -> DataFrame:
    """``with_fact_counts``, and of the entries only those with a label, with what a fact needs of them.

    Most entries of a bundle give no fact, and rows with all of them are many
    times as large to shuffle, sort and store.
    """
    labelled = F.filter("entries", lambda e: e["kind"].isNotNull() & e["raw_label"].isNotNull())
    return with_fact_counts(parsed).withColumn("entries", F.transform(labelled, lambda e: F.struct(
        e["position"].alias("position"), e["kind"].alias("kind"), e["raw_label"].alias("raw_label"))))


def explode_facts(parsed: DataFrame, kind: str, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per fact of each file: file_name, position, fact_index, patient_id, text.

    ``fact_index`` is the 0-based rank of the fact among the file's facts of
    this kind, used to number rows without a global sort.  ``keep`` names
    file-level columns to carry along.
    """
    return (parsed
            .select("file_name", *keep, F.col("owner_id").alias("patient_id"),
                    F.posexplode(fact_entries(kind)).alias("fact_index", "e"))
            .select("file_name", *keep, F.col("e.position").alias("position"),
                    F.col("fact_index").cast("long").alias("fact_index"), "patient_id",
                    clean_text(F.col("e.raw_label")).alias(text_col)))


# -- report-shaped views of the parse ------------------------------------

def read_bundles(parsed_with_hash: DataFrame) -> DataFrame:
    """Readability and entry count per distinct landed row."""
    return (parsed_with_hash
            .select("file_name", "fetched_at", "content_sha256", "readable",
                    F.col("entry_count").cast("int").alias("entry_count"))
            .dropDuplicates(["file_name", "fetched_at", "content_sha256"]))


def explode_entries(parsed: DataFrame) -> DataFrame:
    """One row per entry of every readable bundle with an entry array."""
    return (parsed.where("has_entry_array")
            .select("file_name", F.explode("entries").alias("e"))
            .select("file_name", F.col("e.position").alias("position"),
                    F.col("e.resource_type").alias("resource_type")))


def classify_bundles(parsed: DataFrame) -> DataFrame:
    return parsed.select("file_name", "fetched_at", "status")


def quarantine_rejects(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("status") != F.lit("ok"))
            .select("file_name", "fetched_at", "reason", "size_bytes"))


def extract_patients(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("status") == F.lit("ok"))
            .select("file_name", F.col("owner_id").alias("patient_id"),
                    F.col("owner_gender").alias("gender")))


def extract_conditions(parsed: DataFrame) -> DataFrame:
    ok = parsed.where(F.col("status") == F.lit("ok"))
    return explode_facts(ok, "condition", "condition_text").drop("fact_index")


def condition_onsets_by_month(parsed: DataFrame) -> DataFrame:
    """Cases and distinct patients per condition and month of onset in the ok bundles.

    The month is taken from the date as written; a missing or malformed date
    gives a NULL month.  Patients without an id count as cases only.
    """
    cases = (parsed.where(F.col("status") == F.lit("ok"))
             .select("owner_id", F.explode(fact_entries("condition")).alias("e"))
             .select("owner_id", clean_text(F.col("e.raw_label")).alias("condition_text"),
                     F.when(F.col("e.onset").rlike("^[0-9]{4}-(0[1-9]|1[0-2])"), F.substring("e.onset", 1, 7)).alias("month")))
    per_patient = cases.groupBy("condition_text", "month", "owner_id").agg(F.count("*").alias("n"))
    return per_patient.groupBy("condition_text", "month").agg(F.sum("n").alias("cases"), F.count("owner_id").alias("patients"))


def extract_medications(parsed: DataFrame) -> DataFrame:
    ok = parsed.where(F.col("status") == F.lit("ok"))
    return explode_facts(ok, "medication", "medication_text").drop("fact_index")


def clean_labels(parsed: DataFrame) -> DataFrame:
    """How each distinct raw label is cleaned and whether it survives as a fact."""
    labels = (parsed.where("has_entry_array")
              .select(F.explode(F.filter("entries", lambda e: e["kind"].isNotNull()
                                         & e["raw_label"].isNotNull())).alias("e"))
              .select(F.col("e.kind").alias("kind"), F.col("e.raw_label").alias("raw_text")))
    return (labels.groupBy("kind", "raw_text").agg(F.count(F.lit(1)).alias("occurrences"))
            .withColumn("cleaned", clean_text(F.col("raw_text")))
            .withColumn("kept", F.col("cleaned") != F.lit(""))
            .select("kind", "raw_text", "cleaned", "kept", "occurrences"))


def resource_type_profile(entries: DataFrame) -> DataFrame:
    """Entries, files and the largest per-file count per resource type."""
    per_file = (entries.groupBy("resource_type", "file_name")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_file.groupBy("resource_type")
            .agg(F.sum("n").cast("long").alias("entries"),
                 F.count(F.lit(1)).alias("files"),
                 F.max("n").cast("long").alias("max_per_file")))


def multi_patient_bundles(parsed: DataFrame) -> DataFrame:
    """Ingestible bundles with several Patients; all facts go to the first."""
    ok = with_fact_counts(parsed.where((F.col("status") == F.lit("ok"))
                                       & (F.col("patient_count") >= 2)))
    later = F.slice(F.filter("entries", lambda e: e["is_patient"]), 2, 1 << 30)
    return ok.select(
        "file_name",
        F.col("patient_count").cast("int").alias("patients"),
        F.col("owner_id").alias("owner_id"),
        F.transform(later, lambda e: e["patient_id"]).alias("ignored_ids"),
        (F.col("conditions_found") + F.col("medications_found")).alias("facts"))
