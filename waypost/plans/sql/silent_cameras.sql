SELECT monitor_id, camera_id FROM camera_states WHERE silent
