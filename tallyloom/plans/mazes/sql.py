"""DuckDB SQL equivalents of the maze queries."""

MAZE_HEX_EDGES = """
SELECT a.maze_id, a.grid_row AS from_row, a.grid_col AS from_col, b.grid_row AS to_row,
    b.grid_col AS to_col,
    CASE WHEN b.kind IN ('trap1', 'trap2', 'trap3', 'trap4') THEN 4
         WHEN b.kind IN ('reward1', 'reward2') THEN 0.5 ELSE 1 END::DOUBLE AS weight
FROM maze_cells a CROSS JOIN range(-1, 2) down(dr) CROSS JOIN range(-1, 2) across(dc)
JOIN maze_cells b ON b.maze_id = a.maze_id AND b.grid_row = a.grid_row + dr
    AND b.grid_col = a.grid_col + dc
WHERE a.kind <> 'obstacle' AND b.kind <> 'obstacle'
    AND CASE WHEN dc = 0 THEN dr <> 0 WHEN a.grid_col % 2 = 0 THEN dr <= 0 ELSE dr >= 0 END
"""

MAZE_COST_MAP = f"""
WITH RECURSIVE edges AS MATERIALIZED ({MAZE_HEX_EDGES}),
costs(maze_id, grid_row, grid_col, cost) USING KEY (maze_id, grid_row, grid_col) AS (
    SELECT maze_id, grid_row, grid_col, 0::DOUBLE FROM maze_cells WHERE kind = 'entry'
    UNION ALL
    SELECT e.maze_id, to_row, to_col, min(c.cost + weight)
    FROM costs c JOIN edges e ON e.maze_id = c.maze_id AND from_row = c.grid_row
        AND from_col = c.grid_col
    LEFT JOIN recurring.costs known
        ON known.maze_id = e.maze_id AND known.grid_row = to_row AND known.grid_col = to_col
    WHERE known.cost IS NULL OR c.cost + weight < known.cost GROUP BY ALL
),
arrivals AS (
    SELECT e.maze_id, to_row AS grid_row, to_col AS grid_col, cost + weight AS cost,
        min([from_row, from_col]) AS previous
    FROM costs c JOIN edges e ON e.maze_id = c.maze_id AND from_row = c.grid_row
        AND from_col = c.grid_col
    GROUP BY ALL
)
SELECT maze_id, grid_row, grid_col, kind, cost, previous[1] AS prev_row, previous[2] AS prev_col
FROM costs JOIN maze_cells USING (maze_id, grid_row, grid_col)
LEFT JOIN arrivals USING (maze_id, grid_row, grid_col, cost)
"""

MAZE_NEAREST_TREASURE = """
WITH pairs AS (
    SELECT c.maze_id, c.grid_row, c.grid_col, t.grid_row AS target_row, t.grid_col AS target_col,
        (t.grid_col - c.grid_col)::DOUBLE AS dc,
        t.grid_row - c.grid_row + (t.grid_col % 2 - c.grid_col % 2) / 2 AS dy,
        t.grid_row - floor(t.grid_col / 2) - c.grid_row + floor(c.grid_col / 2) AS dz
    FROM maze_cells c JOIN maze_cells t ON t.maze_id = c.maze_id
    WHERE c.kind <> 'obstacle' AND t.kind = 'treasure'
),
measured AS (
    SELECT maze_id, grid_row, grid_col, unnest(['euclidean', 'hex_steps']) AS metric, target_row,
        target_col,
        unnest([sqrt(0.75 * dc * dc + dy * dy), greatest(abs(dc), abs(dz), abs(dc + dz))])
            AS distance
    FROM pairs
)
SELECT * FROM measured QUALIFY row_number() OVER (
    PARTITION BY maze_id, grid_row, grid_col, metric ORDER BY distance, target_row, target_col) = 1
"""
