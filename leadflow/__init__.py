"""leadflow: lead-to-revenue analytics on Spark.

Column rules live in ``leadflow.functions``, DataFrame jobs in ``leadflow.operators``, raw inputs
and exports in ``leadflow.sources``, one function per report (``(spark, data_dir) -> DataFrame``)
and the batch jobs in ``leadflow.plans``, and the streaming jobs in ``leadflow.streaming``.
"""
