"""Reports over a data folder, one function per report taking ``(spark, data_dir)``, plus the daily
batch and the lead sync job. A workspace per input snapshot shares the expensive intermediates."""
