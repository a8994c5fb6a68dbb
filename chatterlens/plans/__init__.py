"""Jobs over a folder of comment tables: one function per report or job.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; nothing runs until an action is called,
so Catalyst plans each job end to end.
"""
