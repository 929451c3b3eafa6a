"""Runnable jobs: each takes a Spark session and the folder of landed inputs
(`aq_raw_readings`, `aq_stations`, `aq_uploads`, `aq_dashboard_views`) and
returns its result as a DataFrame. Jobs that store tables write them under
the session's shared folder (see `hazelake.session.lake_root`)."""
