"""Training-data preparation at corpus scale.

Every module holds one operator. An operator takes DataFrames, reads only the
columns it is told to, and returns its own columns, so further columns of the
input (whatever their names) neither disturb it nor pass through it.
"""
