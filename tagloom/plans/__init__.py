"""Jobs: compositions of the operators over the raw tables of one data folder.

Each job is a function ``(spark, data_dir, **parameters) -> DataFrame``.
Jobs that store results write under :func:`tagloom.session.storage_root`
(or a folder the caller names) and return what they stored, read back.
"""
