"""Export admin and non-admin user names as text lists."""

from pyspark.sql import DataFrame

from stewardry.operators.roles import get_user_admin_flags
from stewardry.plans.run import Run
from stewardry.sinks.files import is_single_line, write_id_lists


def export_name_lists(run: Run, logins: DataFrame) -> None:
    """Write the user names in classified ``logins`` to the run's ``lists`` directory, one per line.

    A name with a line break would be read as two users, so it is saved to ``unlistable_names``.
    """
    names = run.record("names", get_user_admin_flags(logins))
    run.set_aside("unlistable_names", names.filter(~is_single_line("user_name")))
    run.export("lists", names.filter(is_single_line("user_name")), write_id_lists)
