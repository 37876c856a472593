"""A short synthetic log with one line per report rule, and the corresponding time intervals."""

LINES = [
    "10:00:00.000 [t] INFO  app - at-start",
    "10:00:00.001 [t] INFO  app - inside",
    "10:00:00.999 [t] ERROR app - at-end",
    '10:00:01.500 [t] ERROR app - a,"b"',
    "10:00:02.500 [t] WARN  app - disk is full",
    "10:00:03.000 [t] INFO  app - xERRORx",
    "10:00:03.500 [t] DEBUG - WARNERROR",
    "10:00:03.600 [t] INFO  app - padded  ",
    "10:00:03.700 [t] TRACE app - error",
    "oops ERROR no-time",
    "",
]

PATTERN_LINES = [
    "10:00:00.100 [t] INFO  app - ae0ae0ae0ae0",
    "10:00:00.200 [t] INFO  app - ##########ae0ae0ae0ae0ae0",
    "10:00:00.300 [t] INFO  app - B7kB7kB7kB7kB7kB7k",
    "10:00:01.400 [t] ERROR app - ae0ae0ae0ae0ae0-B7kB7kB7kB7kB7k",
]

INTERVALS = [
    ("10:00:00", "10:00:00.999"),
    ("10:00:01", "10:00:03"),
    ("10:00:02", "10:00:04"),
    ("23:00:00", "01:00:00"),
]
