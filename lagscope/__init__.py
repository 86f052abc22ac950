"""lagscope: timing analysis of stored market-data messages on Spark.

The library measures, per message stream, the processing lag between a
message's reception and its extraction, classifies sequence continuity,
splits lag changes into compression and stretching runs, and pairs prices
across two venues with as-of joins on both clocks to show how pipeline
delay changes the matched quote.  Everything is expressed with DataFrame
operations so that Spark plans, partitions and shuffles the work.
"""

from lagscope.config import AnalysisConfig, DEFAULT_CONFIG

__all__ = ["AnalysisConfig", "DEFAULT_CONFIG"]
