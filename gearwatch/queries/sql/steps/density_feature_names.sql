WITH channels AS (
    SELECT ['gearbox_oil_temp', 'gearbox_bearing_temp', 'vibration_x', 'vibration_y',
            'vibration_z', 'oil_pressure', 'particle_count'] AS base_features
)
SELECT base_features,
       base_features || [name || '_roll_mean' FOR name IN base_features]
                     || [name || '_roll_std' FOR name IN base_features] AS feature_columns
FROM channels
