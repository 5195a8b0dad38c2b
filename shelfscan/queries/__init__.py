"""Every job and report as a function of a session and a data folder.

A function that saves something takes an ``out_dir``; without one it writes to a new scratch folder. Beside a
module lies a ``*_sql`` module that states the same results in plain DuckDB SQL, wherever SQL can state them.
The tests compare the two.
"""
