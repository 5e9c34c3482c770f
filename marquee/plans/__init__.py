"""Jobs: each reads the tables of a folder, runs an operator with the console's default
arguments and returns the result as a lazy DataFrame (writing tables or exports where the job's
purpose is to store something).

Where a job's result can be stated in SQL, the SQL sits beside it as a module constant named
``<JOB>_SQL``; it reads the tables as views under their own names and is used by the tests as an
independent statement of the result.
"""
