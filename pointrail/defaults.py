"""Default parameters. Every operator that uses one also takes it as a keyword argument."""

# Topics that the devices and the detectors publish to.
POSITION_TOPIC = "cursor_positions"
GESTURE_TOPIC = "cursor_gestures"

# Maximum files per micro-batch when reading a topic that the application itself published.
TOPIC_FILES_PER_BATCH = 1_000

# Sampling period, and the size and allowed lateness of a statistics window.
SAMPLE_PERIOD_MS = 100
WINDOW_MS = 5_000
LATENESS_MS = 5_000

# Dashboard: refresh interval, maximum points displayed, and assumed screen resolution.
REFRESH_MS = 100
DASHBOARD_POINTS = 1_000
SCREEN_WIDTH = 1_920
SCREEN_HEIGHT = 1_080

# Gesture matching: points per window, half-width of a normalised shape, the distance below
# which a shape matches a template, and the maximum name length that the archive accepts.
GESTURE_POINTS = 50
SHAPE_SCALE = 100.0
MATCH_THRESHOLD = 1_000.0
GESTURE_NAME_LENGTH = 50

# Side length of a heatmap cell in pixels.
CELL_SIZE = 120

# Inactivity longer than this ends a session.
SESSION_GAP_MS = 30_000

# Maximum gap between two samples for the movement between them to be inferred.
STEP_GAP_MS = 1_000
