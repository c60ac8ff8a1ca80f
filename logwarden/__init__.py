"""Security and reliability analytics over SSH, Linux and HDFS logs, built on Spark."""

__version__ = "0.1.0"
