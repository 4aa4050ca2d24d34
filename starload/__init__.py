"""starload: a PySpark engine that turns health-record feeds into a blood-test star schema.

Raw JSON Lines feeds of blood tests and patients are validated and staged into
typed tables, joined into a blood-test fact with patient, doctor and laboratory
dimensions, checked for data quality, and screened for patients whose summed
cholesterol passes a threshold. Every job is a DataFrame plan that Spark
partitions and shuffles; nothing large passes through the driver.
"""

__all__ = ["schemas"]
