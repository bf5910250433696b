"""Constants shared by several jobs."""

# Time zone for meter billing and day boundaries. All stored timestamps are UTC.
LOCAL_ZONE = "Europe/Madrid"

# Maximum number of records per message.
MESSAGE_SIZE = 1000

# Job logic never depends on the system clock, so runs are reproducible. This run date is used when
# the caller provides none; the CLI passes the current date instead.
DEFAULT_RUN_DATE = "2022-04-10"

# Fallback owner of tables and messages when neither the caller nor the data specifies one.
DEFAULT_USER = "shared"
DEFAULT_NAMESPACE = "https://buildings.example#"
