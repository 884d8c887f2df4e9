"""Migration, validation and reporting of purchase-order data on Apache Spark."""

from orderloom.model import LoadStamp, Tables

__all__ = ["LoadStamp", "Tables"]
