"""Ready-made jobs over a folder of tables, one function of ``(spark, tables_dir)`` each.

Every job reads the named Parquet tables of the folder (``reading_lines``, ``place_lines``,
``profile_vectors``, ``centroid_models``, ``run_args``) and returns a DataFrame.  Jobs that also
write (labelled text, saved models, quarantine tables) write under the session's output root;
see :mod:`sparkmeans.session`.
"""
