"""Starhouse: a bronze, silver and gold sales warehouse for CRM and ERP feeds, on PySpark."""

__version__ = "0.1.0"
