"""Jobs that migrate directory accounts to regular accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.operators import identity
from stewardry.operators.identity import MIGRATED_TABLES
from stewardry.plans.run import Run
from stewardry.sinks.files import write_csv
from stewardry.sources.tables import load_tables


def identity_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    preview: bool = False
) -> DataFrame:
    """Strip the domain prefix from usernames in the role, response, link and content tables.

    Accounts imported under the plain usernames then own that data. Colliding usernames are merged
    silently, so check ``identity_collisions`` first. Publishes the four tables together, and
    writes and returns the distinct new usernames.
    """
    tables = load_tables(spark, data_dir, *MIGRATED_TABLES)
    rewrite = identity.strip_domains(tables)
    with Run(spark, "identity_migration", output_dir, preview=preview) as run:
        usernames = run.record(
            "user_names", identity.migrated_usernames(rewrite.summary)
        )
        run.publish(rewrite.tables, tables.snapshot)
    return usernames


def identity_change_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a log of the values the migration changes, with row counts per source."""
    rewrite = identity.strip_domains(load_tables(spark, data_dir, *MIGRATED_TABLES))
    with Run(spark, "identity_change_log", output_dir) as run:
        return run.record("change_log", rewrite.summary)


def contact_import_file(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Look up an email address for each migrated username and write the contact import CSV.

    Usernames with exactly one email are written to the run's ``import`` folder, and those with
    several or none to ``needs_attention``. Existing accounts are excluded from both. Returns all
    candidates, regardless of status.
    """
    tables = load_tables(spark, data_dir, *MIGRATED_TABLES, "credentials")
    with Run(spark, "contact_import_file", output_dir) as run:
        candidates = run.record("candidates", identity.find_import_candidates(tables))
        _write_import(run, candidates)
    return candidates


def migration_cutover(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Strip domain prefixes, import the new accounts, and check who owns each old username's data.

    The migrated tables and credentials are published together, and the result is computed from
    the published data. ``outcome`` is ``no_account``, ``imported``, ``same_address`` (an existing
    account shares an email with the old one) or ``unconfirmed`` (the account may belong to a
    different user).
    """
    tables = load_tables(spark, data_dir, *MIGRATED_TABLES, "credentials")
    with Run(spark, "migration_cutover", output_dir) as run:
        imported = _write_import(
            run, run.record("candidates", identity.find_import_candidates(tables))
        )
        credentials = identity.import_accounts(tables["credentials"], imported)
        rewritten = {
            **identity.strip_domains(tables).tables,
            "credentials": credentials,
        }
        published = run.publish(rewritten, tables.snapshot)
        return run.record(
            "outcomes", identity.get_cutover_outcomes(tables, published, imported)
        )


def _write_import(run: Run, candidates: DataFrame) -> DataFrame:
    """Write the ``import`` and ``needs_attention`` CSVs and return the import rows."""
    status = F.col("status")
    run.export(
        "needs_attention",
        candidates.filter(status.isin("ambiguous", "no_email")),
        write_csv,
    )
    import_rows = candidates.filter(status == "ready").select("plain_key", "email")
    return write_csv(import_rows, run.folder("import"))
