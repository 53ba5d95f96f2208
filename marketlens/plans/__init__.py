"""Whole jobs over a folder of landed tables, one function per report.

Each job takes a SparkSession and the folder holding the tables, plus its own
keyword parameters, and returns a lazy DataFrame.
"""
