"""Jobs: each takes (spark, folder) plus keyword parameters, reads the
tables of that folder and returns a DataFrame.  Jobs that write (sinks,
upserts, appends, retention) write to a store folder given by `store`, or,
when none is given, to a new folder under the session's checkpoint folder
seeded from `folder`."""
