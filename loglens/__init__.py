"""Log analytics on Apache Spark: reports, audits, streams and models over rotated text logs."""

from loglens.settings import GeneratorSettings, PatternTemplate, ReportSettings

__all__ = ["GeneratorSettings", "PatternTemplate", "ReportSettings"]
