"""fareflow: ride-fare analytics on Spark.

Cleans raw trip exports and accounts for every removed row, derives calendar and
geographic features, profiles the data, summarises it for charts, trains and
compares six families of fare regressors, and turns tables of trip requests into
priced quotes with arrival estimates and a queryable quote history.

Everything is expressed with the DataFrame API so that Catalyst prunes columns,
pushes filters into the Parquet scan and keeps expressions in whole-stage codegen.
"""

__version__ = "0.1.0"
