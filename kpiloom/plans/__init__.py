"""Jobs that read a folder of input tables and compose operators into reports.

Each public function takes ``(spark, base)`` plus keyword parameters with
defaults, reads the tables it needs from ``base`` and returns a lazy DataFrame.
"""
