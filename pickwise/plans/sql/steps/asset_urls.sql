SELECT match_id, seat, 'https://assets.example/cdn/img/champion/splash/' || champion || '_0.jpg' AS splash,
    'https://assets.example/cdn/15.10.1/img/champion/' || champion || '.png' AS icon
FROM {{flatten_picks}}
