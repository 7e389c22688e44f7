"""Column names shared by the click tables."""

CLICK_ID = "click_id"
CLICK_TIME = "click_time"
RECEIVED_TIME = "received_time"

# A timestamp truncated to the date or the hour, used as grouping keys in aggregate tables.
CLICK_DATE = "click_date"
HOUR_START = "hour_start"

# 1 if the click led to an install, 0 if it did not, null if unknown.
LABEL = "is_attributed"

# A label report: a later update to a click's label.
REPORT_ID = "report_id"
REPORT_TIME = "report_time"

# The predicted probability of label 1, the predicted label, and the model run that produced a stored score.
PROBABILITY = "probability"
PREDICTION = "prediction"
RUN_NAME = "run_name"

# The source IP of a click. This key has high cardinality and is heavily skewed.
IP = "ip"

# The advertised app, the device type, its operating system and the publisher.
CATEGORY_COLUMNS = ("app", "device", "os", "channel")

CODE_COLUMNS = (IP, *CATEGORY_COLUMNS)
NUMERIC_COLUMNS = (*CODE_COLUMNS, LABEL)

# The click columns used for training, in CSV export order.
CLICK_COLUMNS = (*CODE_COLUMNS, CLICK_TIME, LABEL)
