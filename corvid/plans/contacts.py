"""Contact-list jobs: phone encryption, CSV/ORC conversion and simple per-row derivations.

Contacts are ``(name string, age int, phone_number string)``, every column nullable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.crypto import (
    decrypt_column,
    encrypt_column,
    key_column,
    register_decrypt_function,
)
from corvid.functions.text import PROFILE_PREFIX, string_profile
from corvid.operators.aggregates import partition_sums
from corvid.sources.files import (
    CONTACTS_SCHEMA,
    read_csv_declared,
    read_csv_header_strings,
    read_orc,
    write_csv,
    write_orc,
)
from corvid.tables import read_table


def phone_encrypt(contacts: DataFrame, key: str) -> DataFrame:
    """Each phone number beside its AES/ECB Base64 ciphertext; NULL stays NULL."""
    return contacts.select("phone_number",
                           encrypt_column(F.col("phone_number"), key).alias("phone_encrypted"))


def phone_decrypt(encrypted: DataFrame, key: str) -> DataFrame:
    """Each ciphertext beside its decrypted phone number; undecryptable values fail the job."""
    return encrypted.select("phone_encrypted",
                            decrypt_column(F.col("phone_encrypted"), key).alias("phone_number"))


def name_profiles(contacts: DataFrame, prefix: str = PROFILE_PREFIX) -> DataFrame:
    """Each contact name beside its one-line text profile."""
    return contacts.select("name", string_profile(F.col("name"), prefix).alias("profile"))


def age_squares(contacts: DataFrame) -> DataFrame:
    """age * age as a 64-bit integer, widened before multiplying so it cannot overflow."""
    age = F.col("age")
    return contacts.select("age", (age.cast("bigint") * age.cast("bigint")).alias("square"))


def even_ages(contacts: DataFrame) -> DataFrame:
    """Ages divisible by two; NULL never passes."""
    return contacts.where(F.col("age") % 2 == 0).select("age")


def ages_with_roots(contacts: DataFrame) -> DataFrame:
    """A (value, root) record per non-null age; the root of a negative age is NaN."""
    age = F.col("age")
    return contacts.where(age.isNotNull()).select(
        F.struct(age.alias("value"), F.sqrt(age).alias("root")).alias("pair"))


def age_partition_sums(contacts: DataFrame) -> DataFrame:
    """One subtotal of the ages per input partition."""
    return partition_sums(contacts, "age")


def hand_rows_to(df: DataFrame, callback: Callable[[dict], None]) -> DataFrame:
    """Call ``callback`` with every row (as a dict) on the executors, in no set order.

    Lazy: the callback runs when the returned DataFrame is executed. The result
    has one row per input partition with the number of rows handed over, so the
    total can be checked against the input. A task retried after a lost
    executor hands its rows over again, so callbacks should be idempotent.
    """
    from pyspark import TaskContext

    def deliver(batches):
        import pyarrow as pa
        handed = 0
        for batch in batches:
            for record in batch.to_pylist():
                callback(record)
            handed += batch.num_rows
        ctx = TaskContext.get()
        yield pa.RecordBatch.from_pydict({"partition_id": [ctx.partitionId() if ctx else 0],
                                          "rows": [handed]},
                                         schema=pa.schema([("partition_id", pa.int32()),
                                                           ("rows", pa.int64())]))

    return df.mapInArrow(deliver, "partition_id int, rows long")


def judged_contacts(contacts: DataFrame) -> DataFrame:
    """``contacts`` with a struct ``clean`` (name, phone, extension) and ``rejected``, the reason why a row is unusable.

    Names lose outer and repeated spaces. A phone number ends at its first ``ext.``, which the extension follows; spaces,
    hyphens and parentheses are left out. A usable row has a name, 7 to 15 digits with or without a leading plus, and no
    extension but digits.
    """
    name = F.trim(F.regexp_replace("name", " +", " "))
    phone = F.translate(F.regexp_replace("phone_number", r"(?is)ext\..*\z", ""), " -()", "")
    extension = F.translate(F.regexp_extract("phone_number", r"(?is)ext\.(.*)\z", 1), " ", "")
    reason = (F.when(name.isNull() | (name == ""), "no name").when(phone.isNull(), "no phone number")
              .when(~phone.rlike(r"\A\+?[0-9]{7,15}\z"), "not a phone number").when(~extension.rlike(r"\A[0-9]*\z"), "not an extension"))
    return contacts.withColumns({
        "clean": F.struct(name.alias("name"), phone.alias("phone"), extension.alias("extension")), "rejected": reason})


def merged_contacts(usable: DataFrame, oldest: int = 150) -> DataFrame:
    """One row per phone, extension and name whatever its case, with the number of rows merged.

    Of several spellings and ages the greatest stays; ages below 0 or above ``oldest`` do not count.
    """
    return (usable.groupBy("clean.phone", "clean.extension", F.lower("clean.name").alias("_name"))
            .agg(F.max("clean.name").alias("name"), F.max(F.when(F.col("age").between(0, oldest), F.col("age"))).alias("age"),
                 F.count(F.lit(1)).alias("rows"))
            .select("name", "phone", "extension", "age", "rows"))


# ---------------------------------------------------------------- file conversions


def csv_to_encrypted_orc(spark: SparkSession, csv_path: str, orc_path: str, key: str,
                         stripe_size: int | None = None, multi_line: bool = True) -> DataFrame:
    """Read contacts CSV (header, declared schema), encrypt phone numbers, overwrite zstd ORC.

    With ``multi_line``, values may hold line breaks, and each file is read by one task; without it, large
    files are split among tasks. Returns the ORC content as written.
    """
    contacts = read_csv_declared(spark, csv_path, CONTACTS_SCHEMA, multi_line=multi_line)
    encrypted = contacts.select("name", "age",
                                encrypt_column(F.col("phone_number"), key).alias("phone_number"))
    write_orc(encrypted, orc_path, stripe_size=stripe_size, compression="zstd")
    return read_orc(spark, orc_path)


def orc_to_decrypted_csv(spark: SparkSession, orc_path: str, csv_path: str, key: str) -> DataFrame:
    """Read encrypted contacts ORC, decrypt phone numbers through a registered SQL function,
    and overwrite CSV with a header. Returns the CSV content as written."""
    fn = register_decrypt_function(spark)
    decrypted = read_orc(spark, orc_path).select(
        "name", "age", F.call_function(fn, F.col("phone_number"), key_column(spark, key)).alias("phone_number"))
    write_csv(decrypted, csv_path)
    return read_csv_declared(spark, csv_path, CONTACTS_SCHEMA, multi_line=True)


def rotate_contact_key(spark: SparkSession, source: str, target: str, old_key: str, new_key: str,
                       stripe_size: int | None = None) -> DataFrame:
    """Write the contacts of ORC folder ``source`` to ``target`` with phone numbers encrypted under ``new_key``.

    ``source`` is only read. A value that does not decrypt with ``old_key`` fails the job. Returns the new content.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("the new folder must not be the old one")
    phone = encrypt_column(decrypt_column(F.col("phone_number"), old_key), new_key)
    write_orc(read_orc(spark, source).withColumn("phone_number", phone), target, stripe_size=stripe_size)
    return read_orc(spark, target)


def contacts_header_csv(spark: SparkSession, csv_path: str, multi_line: bool = True) -> DataFrame:
    """Contacts CSV read with header names and every column as text (``multi_line`` as above)."""
    return read_csv_header_strings(spark, csv_path, multi_line=multi_line)


# ---------------------------------------------------------------- table-folder jobs

def _contacts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "contacts")


def phone_encrypt_job(spark: SparkSession, root: str, key: str) -> DataFrame:
    """Encrypted phone numbers of the contacts table under ``key``."""
    return phone_encrypt(_contacts(spark, root), key)


def contact_string_profile_job(spark: SparkSession, root: str,
                               prefix: str = PROFILE_PREFIX) -> DataFrame:
    """Text profiles of the contact names."""
    return name_profiles(_contacts(spark, root), prefix)


def integer_squares_job(spark: SparkSession, root: str) -> DataFrame:
    """Squares of the contact ages as 64-bit integers."""
    return age_squares(_contacts(spark, root))


def even_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Even contact ages."""
    return even_ages(_contacts(spark, root))


def value_with_root_job(spark: SparkSession, root: str) -> DataFrame:
    """Each non-null contact age paired with its square root."""
    return ages_with_roots(_contacts(spark, root))


def partition_sums_job(spark: SparkSession, root: str) -> DataFrame:
    """Subtotals of the contact ages per partition."""
    return age_partition_sums(_contacts(spark, root))


def rows_to_callback_job(spark: SparkSession, root: str,
                         callback: Callable[[dict], None] | None = None) -> DataFrame:
    """Hand every contact to ``callback`` (by default one that accepts and ignores it)."""
    return hand_rows_to(_contacts(spark, root), callback or (lambda row: None))


def contact_list_cleanup_job(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """The contact list with one row per contact; with ``rejects``, unusable rows are written there, unchanged, with the reason."""
    judged = judged_contacts(_contacts(spark, root))
    if rejects:
        judged.where(F.col("rejected").isNotNull()).drop("clean").write.mode("overwrite").parquet(rejects)
    return merged_contacts(judged.where(F.col("rejected").isNull()))


# ---------------------------------------------------------------- SQL statements of the results

CONTACT_STRING_PROFILE_SQL = """
SELECT name,
       '""" + PROFILE_PREFIX.replace("'", "''") + """' || regexp_replace(upper(replace(name, 'ß', 'SS')), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')
       || ', ' || CAST(length(name) AS VARCHAR) || ', ' || substr(name, 1, 1) || ', ' || reverse(name) AS profile
FROM contacts
"""

INTEGER_SQUARES_SQL = "SELECT age, CAST(age AS BIGINT) * CAST(age AS BIGINT) AS square FROM contacts"

EVEN_VALUES_SQL = "SELECT age FROM contacts WHERE age % 2 = 0"

VALUE_WITH_ROOT_SQL = """
SELECT {'value': age, 'root': CASE WHEN age < 0 THEN CAST('NaN' AS DOUBLE) ELSE sqrt(age) END} AS pair
FROM contacts WHERE age IS NOT NULL
"""

CONTACT_LIST_CLEANUP_SQL = r"""
WITH c AS (
  SELECT trim(regexp_replace(name, ' +', ' ', 'g'), ' ') AS name, age,
         translate(regexp_replace(phone_number, '(?is)ext\..*$', ''), ' -()', '') AS phone,
         replace(regexp_extract(phone_number, '(?is)ext\.(.*)$', 1), ' ', '') AS extension FROM contacts)
SELECT max(name) AS name, phone, extension, max(age) FILTER (age BETWEEN 0 AND 150) AS age, count(*) AS rows
FROM c WHERE name <> '' AND regexp_full_match(phone, '[+]?[0-9]{7,15}') AND regexp_full_match(extension, '[0-9]*')
GROUP BY phone, extension, lower(name)
"""
