"""Logging for the rows, files or deliveries that a job skipped."""

import logging

from pyspark.sql import DataFrame

from spintally.workspace import generate_unique_name

logger = logging.getLogger(__name__)

MAX_ECHOED_LINES = 20


def log_problems(problems: DataFrame, folder: str, label: str) -> None:
    """Write `problems` as JSON Lines to a new subfolder of `folder`.

    Executors write the log because it can be as large as the input. The first `MAX_ECHOED_LINES`
    lines are also sent to the application log, prefixed with `label`.
    """
    log_path = f"{folder}/{generate_unique_name()}"
    problems.write.json(log_path, ignoreNullFields=False)
    lines = problems.sparkSession.read.text(log_path).take(MAX_ECHOED_LINES)
    for (line,) in lines:
        logger.warning("%s: %s", label, line)
    if lines:
        logger.warning("%s: the full list is in %s", label, log_path)
