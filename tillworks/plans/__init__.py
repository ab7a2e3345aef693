"""Business reports: side-effect-free transformations from the loaded tables to a DataFrame.

Unless a report states otherwise, ids are compared as exact strings, null ids never match, duplicate
rows are counted as in a regular SQL join, and orders of every status are included.
"""
