"""Allowed values shared by producers and consumers. All values are case-sensitive."""

# Match event types accepted by the ingestion API.
EVENT_TYPES = (
    "pass",
    "shot",
    "shot_on_target",
    "goal",
    "own_goal",
    "foul",
    "yellow_card",
    "red_card",
    "substitution",
    "offside",
    "corner",
    "free_kick",
    "penalty",
    "penalty_saved",
    "interception",
    "tackle",
    "save",
    "injury",
    "var_review",
    "kickoff",
    "half_time",
    "second_half",
    "full_time",
)

# Match events that are notable to viewers and appear in a commentary feed.
NOTABLE_EVENT_TYPES = (
    "goal",
    "own_goal",
    "shot_on_target",
    "penalty",
    "penalty_saved",
    "yellow_card",
    "red_card",
    "var_review",
    "substitution",
    "injury",
    "kickoff",
    "half_time",
    "second_half",
    "full_time",
)

# Match events that drive engagement, in descending order of impact.
MAJOR_EVENT_TYPES = (
    "goal",
    "own_goal",
    "red_card",
    "penalty",
    "var_review",
    "shot_on_target",
    "yellow_card",
)

# Events that mark match phases, in chronological order.
PHASES = ("kickoff", "half_time", "second_half", "full_time")

# Viewer action types; the seventh engagement type, "session", only reports presence.
ACTION_TYPES = ("reaction", "comment", "video_action", "share", "prediction", "click")
ENGAGEMENT_TYPES = (*ACTION_TYPES, "session")

# Device types; the ingestion API maps any other value to "unknown".
KNOWN_DEVICES = ("mobile", "desktop", "tablet", "tv")
DEVICE_TYPES = (*KNOWN_DEVICES, "unknown")

# ``team_id`` values for the home and away teams.
HOME, AWAY = 1, 2

# The last minute of extra time.
LAST_GAME_MINUTE = 120

# Ingestion API endpoints for match events and engagement batches.
EVENTS_ENDPOINT = "/api/events"
ENGAGEMENTS_ENDPOINT = "/api/engagements"
