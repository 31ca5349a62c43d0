"""Claims risk-adjustment and readmission analytics on Spark DataFrames.

The library turns a raw inpatient claim feed and yearly beneficiary files into
a deduplicated, pseudonymized Silver claims table, CMS-HCC style risk scores per
patient and payment year, 30-day readmission labels, a readmission classifier,
population reports and data-quality checks.

Layout:

- ``rafline.functions``: column expressions (dates, money, codes, hashing, bands).
- ``rafline.sources``: readers and writers for tables, CSV, JSON and feed pages.
- ``rafline.operators``: DataFrame -> DataFrame building blocks.
- ``rafline.streaming``: cursor handling and incremental landing of feed pages.
- ``rafline.plans``: end-to-end jobs, one per query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
