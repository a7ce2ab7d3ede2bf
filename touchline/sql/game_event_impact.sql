-- Responses and responding users per match, event type and game minute, without forming pairs.
-- Times are in microseconds, and a slot is named by its start. operators/impact.py has the idea.
-- Columns are marked as never null, so that no join adds a filter to one branch alone, and branches
-- share their shuffles. Actions are joined by hash, so that they are never sorted or broadcast.
WITH plays AS (
    SELECT *, count(*) OVER (PARTITION BY match_id, game_minute) > {flagged_events} AS is_crowded,
        shiftleft(1L, row_number() OVER (PARTITION BY match_id, game_minute ORDER BY at, name) - 1)
            AS flag
    FROM (
        SELECT coalesce(match_id, '') AS match_id, coalesce(game_minute, 0) AS game_minute,
            coalesce(event_type, '') AS name, coalesce(unix_micros(ts), 0) AS at
        FROM {match_events} WHERE ts IS NOT NULL
    )
),

acts AS (
    SELECT coalesce(match_id, '') AS match_id, coalesce(game_minute, 0L) AS acted_in,
        coalesce(user_id, '') AS name, coalesce(unix_micros(ts), 0) AS at
    FROM {engagement_events} WHERE ts IS NOT NULL
),

-- Unless a minute is crowded, each of its events has a bit, and one number says which of them an
-- action answers. Events are answered in their own minute and the next.
answers AS (
    SELECT /*+ SHUFFLE_HASH(listed) */ match_id, game_minute, name,
        aggregate(latest_first, 0L, (flags, t) ->
            shiftleft(flags, 1) | if(at > t AND at < t + {window}, 1L, 0L)) AS answered
    FROM (
        SELECT *, explode(array(game_minute, game_minute + 1L)) AS acted_in
        FROM (
            SELECT match_id, game_minute, sort_array(collect_list(at), false) AS latest_first,
                min(at) AS opens, max(at) + {window} AS closes
            FROM plays WHERE NOT is_crowded GROUP BY ALL
        )
    ) AS listed
    JOIN acts USING (match_id, acted_in)
    WHERE at > opens AND at < closes
),

-- How many actions, and how many users with all their actions, answer just these events.
answer_counts AS (
    SELECT match_id, game_minute, answered, sum(if(name IS NULL, copies, 0)) AS actions,
        count(name) AS users
    FROM (
        SELECT match_id, game_minute, name, bit_or(answered) AS answered, count(*) AS copies
        FROM answers GROUP BY match_id, game_minute, GROUPING SETS ((name), (answered))
    )
    GROUP BY ALL
),

flagged AS (
    SELECT name AS event_type, match_id, game_minute,
        zeroifnull(actions * bit_count(answered & flags)) AS pairs,
        if((answered & flags) != 0, users, 0) AS responders
    FROM (
        SELECT match_id, game_minute, name, bit_or(flag) AS flags
        FROM plays WHERE NOT is_crowded GROUP BY ALL
    )
    LEFT JOIN answer_counts USING (match_id, game_minute)
),

-- Crowded minutes are swept instead. That moves more rows, but copes with any number of events.
moments AS (
    SELECT *, at - pmod(at, {window}) AS slot
    FROM (
        SELECT true AS is_event, match_id, game_minute, name, at FROM plays WHERE is_crowded
        UNION ALL
        SELECT /*+ SHUFFLE_HASH(crowded) */ false, match_id, game_minute, name, at
        FROM (
            SELECT *, explode(array(game_minute, game_minute + 1L)) AS acted_in
            FROM (SELECT DISTINCT match_id, game_minute FROM plays WHERE is_crowded)
        ) AS crowded
        JOIN acts USING (match_id, acted_in)
    )
),

-- A run is a series of moments without a pause as long as the window. The first and the last moment
-- of a slot stand for all.
runs AS (
    SELECT is_event, match_id, game_minute, name,
        filter(visits.first_at, (t, i) -> (t - get(visits, i - 1).last_at < {window}) IS NOT TRUE)
            AS firsts,
        filter(visits.last_at, (t, i) -> (get(visits, i + 1).first_at - t < {window}) IS NOT TRUE)
            AS lasts
    FROM (
        SELECT is_event, match_id, game_minute, name, sort_array(collect_list(visit)) AS visits
        FROM (
            SELECT is_event, match_id, game_minute, name, slot,
                struct(min(at) AS first_at, max(at) AS last_at) AS visit
            FROM moments GROUP BY ALL
        )
        GROUP BY ALL
    )
),

-- Each run once for every slot that it covers. A run of events lasts until its last window closes.
pieces AS (
    SELECT *, opens >= slot AS is_first, closes < slot + {window} AS is_last
    FROM (
        SELECT is_event, match_id, game_minute, name, opens, size(firsts) > 1 AS is_scattered,
            lasts[run] + if(is_event, {window}, 0) AS closes, get(firsts, run + 1) AS reopens,
            if(run = 1, xxhash64(firsts, lasts), NULL) AS pattern
        FROM runs LATERAL VIEW posexplode(firsts) AS run, opens
    )
    LATERAL VIEW explode(
        sequence(opens - pmod(opens, {window}), closes - pmod(closes, {window}), {window})
    ) AS slot
),

-- What is counted: actions, users whose run begins, and users whose run began in an earlier slot
-- less those whose run is over. Marks with a corner are points in a plane, the others in time.
marks(match_id, game_minute, slot, scattered, lane, corner, at, actions, users, earlier) AS (
    SELECT match_id, game_minute, slot, false, 'time', NULL, at, 1, 0, 0
    FROM moments WHERE NOT is_event
    UNION ALL
    SELECT match_id, game_minute, slot, is_scattered, stack(3,
        'time', NULL, greatest(opens, slot), 0, int(is_first), int(NOT is_first),
        'time', NULL, if(is_last, closes, NULL), 0, 0, -1,
        'pause', slot + {window} - closes, if(is_last, reopens, NULL), 0, 1, 0)
    FROM pieces WHERE NOT is_event
    UNION ALL
    SELECT match_id, game_minute, slot, false, 'bridge', greatest(opens - slot + 1, 0), -closes,
        0, 1, 0
    FROM (SELECT * FROM pieces WHERE NOT is_event AND NOT is_scattered AND opens < closes)
    SEMI JOIN (SELECT * FROM pieces WHERE is_event AND is_last AND reopens IS NOT NULL)
        USING (match_id, game_minute, slot)
    UNION ALL
    SELECT viewer.match_id, viewer.game_minute, xxhash64(kind.firsts, kind.lasts), false, 'both',
        NULL, 0, 0, 1, 0
    FROM (SELECT * FROM runs WHERE NOT is_event AND size(firsts) > 1) AS viewer
    JOIN (
        SELECT DISTINCT match_id, game_minute, firsts, lasts
        FROM runs WHERE is_event AND size(firsts) > 1
    ) AS kind
        ON viewer.match_id = kind.match_id AND viewer.game_minute = kind.game_minute
        AND exists(arrays_zip(kind.firsts, kind.lasts), events ->
            exists(arrays_zip(viewer.firsts, viewer.lasts), actions ->
                actions.lasts > events.firsts AND actions.firsts < events.lasts + {window}))
),

-- Who counts. A probe weighs the marks of its lane that are before it, and below its corner if any.
probes(
    event_type, match_id, game_minute, slot, scattered, lane, corner, at, actions, users, earlier
) AS (
    -- An event's window is the rest of its slot and the start of the next.
    SELECT name, match_id, game_minute, place, false, 'time', NULL, until, sign, 0, 0
    FROM moments
    LATERAL VIEW stack(3,
        slot, slot + {window}, 1,
        slot, at + 1, -1,
        slot + {window}, at + {window}, 1
    ) AS place, until, sign
    WHERE is_event
    UNION ALL
    SELECT name, match_id, game_minute, place, scattered, lane, corner, until, 0, users, earlier
    FROM pieces
    LATERAL VIEW explode(if(is_scattered, array(false), array(false, true))) AS scattered
    LATERAL VIEW stack(5,
        -- The users' runs that overlap this one.
        slot, 'time', NULL, least(closes, slot + {window}), 1, 0,
        slot, 'time', NULL, if(is_first, opens + 1, NULL), 0, 1,
        -- A user whose pause lies within this run has been counted twice.
        slot, 'pause', least(slot - opens, 1) + {window},
            if(scattered AND closes - {window} >= greatest(opens + 1, slot), closes, NULL), -1, 0,
        -- So has one whose run bridges the pause after this one.
        slot, 'bridge', closes - slot + 1, if(is_last, -reopens, NULL), -1, 0,
        -- For a scattered type, scattered users were left out above and compared one by one.
        pattern, 'both', NULL, if(is_first AND pattern IS NOT NULL, 1L, NULL), 1, 0
    ) AS place, lane, corner, until, users, earlier
    WHERE is_event
),

-- A corner is below another if it has the 0 at the first bit in which they differ. So a mark goes
-- to a node for each of its zeros and a probe to one for each of its ones; they meet at most once.
entries AS (
    SELECT event_type, match_id, game_minute, slot, scattered, lane, at,
        shiftleft(shiftright(corner, bit) | 1, bit) AS node,
        sum(actions) AS actions, sum(users) AS users, sum(earlier) AS earlier
    FROM (SELECT * FROM probes UNION ALL SELECT NULL, * FROM marks)
    LATERAL VIEW explode(if(corner IS NULL, array(0), sequence(0, int(log2({window} + 1))))) AS bit
    WHERE at IS NOT NULL AND (corner IS NULL OR getbit(corner, bit) = int(event_type IS NOT NULL))
    GROUP BY ALL
),

swept AS (
    SELECT event_type, match_id, game_minute,
        actions * sum(if(event_type IS NULL, actions, 0)) OVER before AS pairs,
        users * sum(if(event_type IS NULL, users, 0)) OVER before
            + earlier * sum(if(event_type IS NULL, earlier, 0)) OVER before AS responders
    FROM entries
    WINDOW before AS (
        PARTITION BY slot, game_minute, node, scattered, lane, match_id
        ORDER BY at, event_type IS NULL ROWS UNBOUNDED PRECEDING
    )
)

SELECT match_id, event_type AS game_event_type, game_minute, sum(pairs) AS engagement_triggered,
    sum(responders) AS users_engaged
FROM (SELECT * FROM flagged UNION ALL SELECT * FROM swept WHERE event_type IS NOT NULL)
GROUP BY ALL
ORDER BY engagement_triggered DESC, match_id, game_event_type, game_minute
