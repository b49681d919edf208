"""How strict modes report the input that they refuse."""

from pyspark.sql import DataFrame


class BadInputError(ValueError):
    """A strict run met a row that a lenient run would have skipped or marked."""


def raise_if_any_rows(offenders: DataFrame, problem: str) -> None:
    """Raise ``BadInputError`` with one example if ``offenders`` has a row.

    The check runs at once, as a job of its own. An error expression inside a lazy plan could be
    pruned or reordered away, and would surface only after output had been partly written.
    """
    example = offenders.first()
    if example is not None:
        raise BadInputError(f"{problem}: {example.asDict()}")
