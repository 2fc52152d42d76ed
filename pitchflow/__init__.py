"""pitchflow: soccer player-tracking analytics as composable Spark DataFrame jobs.

Raw telemetry topics, wide tracking CSV lines, pass-event archives and match sheets go in;
frames, touches, possession, passes, pass graphs with triangle counts and PageRank influence,
leaderboards and possession shares come out. Every operator is keyed by match, so one job
covers an archive of many matches in batch, or live feeds with Structured Streaming.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Send this package's Python functions to executors by value.

    The per-graph solvers and streaming state functions then run on executors whether or not
    the package is installed there.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
